"""Document fingerprints as invertible Bloom lookup sketches, which tell how two versions differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: A paragraph: up to three sentences of one line. Shorter pieces than lines, so that a change hides less.
PARAGRAPH = r"(?:[^.!?\n]*+[.!?]++){1,3}|[^.!?\n]++"
#: Each digest lies in one cell of each of three tables.
TABLES = 3
#: Cells of the sketch that is kept as the fingerprint.
CELLS = 24
#: Times that cells holding one digest are looked for, table by table.
STEPS = 12


def paragraph_digests(text: Column) -> Column:
    """64-bit hashes of the distinct paragraphs of a text; null and blank lines give none."""
    parts = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0))
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _slot(digest: Column, number: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(number)), F.lit(cells // TABLES))


def fingerprint(digests: Column, cells: int = CELLS) -> Column:
    """The sketch as text: of each cell how many digests it holds and their exclusive or, in hexadecimal digits."""

    def row(number: int) -> Column:
        def cell(slot: Column) -> Column:
            held = F.filter(digests, lambda d: _slot(d, number, cells) == slot)
            return F.concat(F.hex(F.size(held)), F.lit(":"), F.hex(F.aggregate(held, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))))

        return F.transform(F.sequence(F.lit(0), F.lit(cells // TABLES - 1)), cell)

    return F.concat_ws(" ", *map(row, range(TABLES)))


def _entry(number: Column | int, slot: Column, count: Column, digest: Column, check: Column) -> Column:
    number = F.lit(number) if isinstance(number, int) else number
    return F.struct(number.alias("number"), slot.alias("slot"), count.alias("count"), digest.alias("digest"), check.alias("check"))


def _peel(pairs: DataFrame, cells: int) -> DataFrame:
    """Digests recovered from the difference of two sketches, and how many cells were left.

    Sketches are linear: digests of ``a`` count 1 and those of ``b`` -1, so what both hold cancels out. A cell with
    one digest gives it away; it is then taken out of its cells in the other two tables, which may free further ones.
    All steps keep the partitioning by ``pair``, so only the first one shuffles.
    """

    def check(digest: Column) -> Column:
        return F.xxhash64(digest, F.lit(-1))

    def signed(digests: str, sign: int) -> Column:
        return F.transform(digests, lambda d: F.struct(d.alias("d"), F.lit(sign).alias("s")))

    d, s = F.col("x.d"), F.col("x.s")
    rows = pairs.repartition("pair").select("pair", F.explode(F.concat(signed("a", 1), signed("b", -1))).alias("x")) \
        .select("pair", F.inline(F.array(*[_entry(n, _slot(d, n, cells), s, d, check(d)) for n in range(TABLES)])))
    nothing = F.lit(0).cast("long")
    for step in range(STEPS + 1):
        rows = rows.groupBy("pair", "number", "slot").agg(F.sum("count").cast("int").alias("count"), F.bit_xor("digest").alias("digest"),
                                                          F.bit_xor("check").alias("check")).filter("count <> 0 or digest <> 0 or check <> 0")
        if step < STEPS:
            turn, digest = step % TABLES, F.col("digest")
            alone = (F.col("number") == turn) & (F.abs("count") == 1) & (F.col("check") == check(digest))
            out = [_entry(n, _slot(digest, n, cells), -F.col("count"), digest, F.col("check")) for n in range(TABLES) if n != turn]
            found = _entry(TABLES, digest, F.col("count"), nothing, nothing)
            same = _entry(F.col("number"), F.col("slot"), F.col("count"), digest, F.col("check"))
            rows = rows.select("pair", F.inline(F.when(alone, F.array(found, *out)).otherwise(F.array(same))))
    known = F.col("number") == TABLES
    return rows.groupBy("pair").agg(F.collect_list(F.when(known & (F.col("count") > 0), F.col("slot"))).alias("only_a"),
                                    F.collect_list(F.when(known & (F.col("count") < 0), F.col("slot"))).alias("only_b"),
                                    F.count_if(~known).alias("cells_left"))


def differences(pairs: DataFrame, cells: int = CELLS, growth: int = 8) -> DataFrame:
    """The digests that only one of two versions has: ``pair``, ``only_a`` and ``only_b``.

    ``pairs`` has a unique ``pair`` and the distinct digests ``a`` and ``b``. Sketches of ``cells`` cells recover about
    two thirds as many digests; pairs that differ more are tried again with ``growth`` times the cells, until every
    difference is known. Null arrays count as empty. Equal versions return empty arrays.
    """
    checkpoint_root(pairs.sparkSession)
    empty = F.array().cast("array<long>")
    pairs = pairs.select("pair", *[F.coalesce(c, empty).alias(c) for c in ("a", "b")])
    left, known = pairs, None
    while True:
        tried = _peel(left, cells).checkpoint()
        solved = tried.filter("cells_left = 0").drop("cells_left")
        known = solved if known is None else known.unionByName(solved)
        failed = tried.filter("cells_left > 0").select("pair")
        if failed.isEmpty():
            break
        left, cells = left.join(failed, "pair", "left_semi"), cells * growth
    return pairs.select("pair").join(known, "pair", "left").select("pair", *[F.coalesce(c, empty).alias(c) for c in ("only_a", "only_b")])


def likeness(size_a: Column, size_b: Column, only_a: Column, only_b: Column) -> Column:
    """Shared paragraphs as a share of all paragraphs of two versions; 1 if neither has any."""
    shared, both = size_a - only_a, size_b + only_a
    return F.when(both == 0, 1.0).otherwise(shared / both)
