"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words that each source should give: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row (``source``, ``source_size``) for each source. Sources in
    code-point order, null last, take the ``weights`` in turn. They share ``share`` times
    all words in proportion; a target stops at ``most`` times its source's size and
    the excess goes to the others by weight, until none is above.

    Sharing is solved directly: with sources in order of the share at which they fill
    up, all before some place are full and the rest take equal amounts for their weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(most))).withColumn("fills_at", F.col("most") / F.col("weight"))
    rows = rows.withColumn("place", F.row_number().over(Window.orderBy("fills_at", F.col("source").isNull(), "source")))
    in_order = Window.orderBy("place")
    before, after = in_order.rowsBetween(Window.unboundedPreceding, -1), in_order.rowsBetween(0, Window.unboundedFollowing)
    whole = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (whole - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    # the first source that isn't filled sets the level for all after it
    water = F.min_by("level", F.when(F.col("level") <= F.col("fills_at"), F.col("place"))).over(Window.partitionBy())
    target = F.when(water.isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * water))
    return rows.select("source", "source_size", target.alias("target"))


def running_sum(rows: DataFrame, value: str, order: Sequence[str], group: str | None = None, name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows before this one in ``order``, within ``group`` if given.

    Rows are sorted over all partitions; each partition sums its own rows and adds
    the totals of those before it. So no group has to fit into one task. ``order`` must
    begin with ``group`` and decide between all rows that differ.
    """
    checkpoint_root(rows.sparkSession)
    keys = [group] if group else []
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()).checkpoint()
    own = Window.partitionBy("part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("part", *keys).agg(F.sum(value).alias("total"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", *[F.col(k).alias(f"{k}_") for k in keys], F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    same: Column = F.col("part") == F.col("part_")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_"))
    return (ranged.withColumn(name, F.coalesce(F.sum(value).over(own), F.lit(0)))
            .join(offsets.withColumnRenamed("part", "part_"), same)
            .withColumn(name, F.col(name) + F.col("offset")).select(*rows.columns, name))


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Each source sends its documents in an order shuffled by a hash of id and text, up to
    ``most`` times over. A copy's virtual finish time is the words its source has sent
    by its end, divided by the source's target. All copies are sorted by that time and
    the mix ends where it has the words of all targets, so at any point the sources
    stand near their proportions.

    Returns one row for each row of ``docs``: ``id_col``, ``text_key`` (a hash of the text), ``source``, ``size`` (words
    between white space; null text: 0), ``source_size``, ``target``, ``copies`` and
    ``taken`` (``size`` times ``copies``). Null is a source of its own. Rows that repeat
    an id are documents of their own. Sources are few enough to sort in one task; their
    documents never meet in one.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
                        F.xxhash64(text).alias("text_key")).withColumn("turn", F.xxhash64(F.col("id").cast("string"), "text_key")).checkpoint()
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most).checkpoint()
    sent = running_sum(sizes, "size", ["source", "turn", "id", "size"], "source").alias("s")
    known = (sent.join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
             .select("s.*", "source_size", "target")).checkpoint()

    def finish(copy: Column) -> Column:
        words = copy * F.col("source_size") + F.col("before") + F.col("size")
        return F.when(F.col("target") > 0, words / F.col("target")).otherwise(F.lit(0.0))

    copies = known.select("size", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("copy"), "source_size", "before", "target") \
        .select(finish(F.col("copy")).alias("finish"), "size").withColumnRenamed("size", "words")
    # equal times are one entry, so that they are taken or left together
    times = copies.groupBy("finish").agg(F.sum("words").alias("words"))
    budget = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0)).alias("budget"))
    last = (running_sum(times, "words", ["finish"], name="earlier").crossJoin(F.broadcast(budget))
            .filter(F.col("earlier") + F.col("words") / 2 <= F.col("budget")).agg(F.max("finish").alias("last")))
    taken = sum((F.when(finish(F.lit(c)) <= F.col("last"), 1).otherwise(0) for c in range(most)), F.lit(0))
    return (known.crossJoin(F.broadcast(last)).withColumn("copies", taken.cast("int"))
            .select(F.col("id").alias(id_col), "text_key", F.col("source").alias("source"), "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often training reads each.

    Takes the options of :func:`mix`. Documents are told apart by id and text, so those without an id keep
    numbers of their own; rows equal in both share the largest.
    A column ``copies`` of ``docs`` is replaced.
    """
    found = mix(docs, id_col=id_col, text_col=text_col, **options)
    found = (found.groupBy(F.col(id_col).alias("mixed_id"), F.col("text_key").alias("mixed_key"))
             .agg(F.max("copies").alias("mixed_copies")).filter("mixed_copies > 0"))
    same = F.col(id_col).eqNullSafe(F.col("mixed_id")) & (F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit(""))) == F.col("mixed_key"))
    return docs.drop("copies").join(found, same).withColumn("copies", F.col("mixed_copies")).drop("mixed_id", "mixed_key", "mixed_copies")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document in a mix of 150 % of the corpus, sources weighing 5, 2 and 1 in turn."""
    found = mix(table(spark, sf_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
