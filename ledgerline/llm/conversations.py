"""Repair of conversation structure: the cheapest edits that make turns alternate, found by dynamic programming."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root

#: Turns solved together; a longer conversation is split into pieces of at most this many.
PIECE_BITS = 10
#: Turns held by numpy at once.
SLICE_TURNS = 1 << 14
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: States: nothing yet, after system, after user, after assistant. What the next turn must be, and where it leads.
WANTED = np.array([1, 1, 2, 1])
STEP = np.array([2, 2, 3, 2])
NEVER = 1 << 28
#: Edits in ASCII order. R and I name a user turn, r and i an assistant turn.
EDITS = np.frombuffer(b" DIKR DiKr", np.uint8)
#: What closes a conversation that ends in each state.
TAILS = ((0, ""), (2 * INSERT, "Ii"), (INSERT, "i"), (0, ""))


def _row_costs(codes: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs to the end if a turn is deleted, kept or given another role: one number for each state and exit."""
    role, truncated, faulty = codes & 3, codes >> 2 & 1, codes >> 3 & 1
    blocked = (NEVER * faulty + TRUNCATED * truncated)[:, None, None]
    moved = after[:, STEP] + blocked
    keep = np.where((role[:, None] == WANTED)[:, :, None], moved, NEVER)
    system = role == 0
    keep[system, 0] = (after[:, 1] + blocked[:, 0])[system]
    return DELETE + after, keep, REROLE + moved


def solve(counts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The cheapest edits through each piece, from each of 4 states to each of 4 states.

    ``codes`` has the turns of all pieces: the role (0 system, 1 user, 2 assistant, 3 other), plus
    4 if truncated, plus 8 if it must be deleted. Costs to go are found from the end. Steps that
    keep to them form a graph whose nodes have one next node for each letter. Nodes are ranked
    by the first 1, 2, 4, ... letters of their least audit: a rank over twice the length is a
    node's own rank with that of the node so many letters on. The doubled pointers then give all
    letters of the chosen paths at once.

    Returns for each piece 16 costs, 16 ranks that order the audits from one state, and 16 audits.
    """
    pieces, base = len(counts), np.cumsum(counts + 1) - counts - 1
    turn = np.cumsum(counts) - counts
    cost = np.full((len(codes) + pieces, 4, 4), NEVER, np.int64)
    cost[(base + counts)[:, None], np.arange(4), np.arange(4)] = 0
    for back in range(1, int(counts.max(initial=0)) + 1):
        which = counts >= back
        at = (base + counts - back)[which]
        best = np.minimum.reduce(_row_costs(codes[(turn + counts - back)[which]], cost[at + 1]))
        for _ in range(3):
            best = np.minimum(best, INSERT + best[:, STEP])
        cost[at] = np.minimum(best, NEVER)

    at = np.delete(np.arange(len(cost)), base + counts)
    own, node = cost[at], np.arange(cost.size).reshape(cost.shape)
    delete, keep, rerole = _row_costs(codes, cost[at + 1])
    kept = node[at + 1][:, STEP]
    system = codes & 3 == 0
    kept[system, 0] = node[at + 1][system, 1]
    letter, following = np.zeros(cost.shape, np.int64), node.copy()
    choices = [own == delete, own == INSERT + own[:, STEP], own == keep, own == rerole]
    letter[at] = np.where(own < NEVER, np.select(choices, [1, 2, 3, 4], 0), 0)
    following[at] = np.where(own < NEVER, np.select(choices, [node[at + 1], node[at][:, STEP], kept, node[at + 1][:, STEP]], node[at]), node[at])

    letter = letter.ravel()
    rank, steps, pointers = letter, (letter > 0).astype(np.int64), [following.ravel()]
    while letter[pointers[-1]].any():
        ahead = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        steps, ahead = steps + steps[ahead], ahead[ahead]
        pointers.append(ahead)
    start = node[base].reshape(-1)
    start_of = np.repeat(start, steps[start])
    ends = np.concatenate([[0], np.cumsum(steps[start])])
    nth = np.arange(ends[-1]) - np.repeat(ends[:-1], steps[start])
    for bit, ahead in enumerate(pointers):
        start_of = np.where(nth >> bit & 1, ahead[start_of], start_of)
    text = EDITS[letter[start_of] + 5 * (start_of // 4 % 4 == 2)]
    audits = pa.StringArray.from_buffers(len(start), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text))
    return cost[base].reshape(-1, 16), rank[start].reshape(-1, 16), audits


def _solve_pieces(pieces: DataFrame) -> DataFrame:
    """``solve`` for all rows of ``pieces``, a bounded number of turns at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(np.array(pc.list_value_length(batch.column("codes"))))
            cuts = [0, *np.flatnonzero(np.diff(ends // SLICE_TURNS)) + 1, batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a):
                counts = np.array(pc.list_value_length(part.column("codes"))).astype(np.int64)
                cost, rank, audits = solve(counts, np.array(pc.list_flatten(part.column("codes"))).astype(np.int64))
                sixteen = pa.array(np.arange(0, 16 * len(counts) + 1, 16), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), part.column("piece"), pa.ListArray.from_arrays(sixteen, pa.array(cost.ravel())),
                     pa.ListArray.from_arrays(sixteen, pa.array(rank.ravel())), pa.ListArray.from_arrays(sixteen, audits)],
                    ["conv_id", "piece", "costs", "ranks", "audits"])

    kind = pieces.schema["conv_id"].dataType.simpleString()
    return pieces.select("conv_id", "piece", "codes").mapInArrow(
        run, f"conv_id {kind}, piece long, costs array<long>, ranks array<long>, audits array<string>")


def choose(pieces: list[dict]) -> tuple[int, list[int], str]:
    """The cheapest, then least way through consecutive pieces: cost, place of each one's audit, closing edits."""
    to_go = [[cost for cost, _ in TAILS]]
    for piece in reversed(pieces):
        to_go.append([min(piece["costs"][4 * p + q] + to_go[-1][q] for q in range(4)) for p in range(4)])
    to_go.reverse()
    state, picks = 0, []
    for piece, after in zip(pieces, to_go[1:]):
        picks.append(min(range(4 * state, 4 * state + 4), key=lambda i: (piece["costs"][i] + after[i % 4], piece["ranks"][i])))
        state = picks[-1] % 4
    return to_go[0][0], picks, TAILS[state][1]


def _choose_paths(solved: DataFrame) -> DataFrame:
    grouped = solved.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "costs", "ranks"))).alias("pieces"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("pieces").to_pylist()
            chosen = [choose(r) for r in rows]
            picks = [[{"piece": p["piece"], "pick": i} for p, i in zip(r, c[1])] for r, c in zip(rows, chosen)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([c[0] for c in chosen], pa.int64()), pa.array([c[2] for c in chosen], pa.string()),
                 pa.array(picks, pa.list_(pa.struct([("piece", pa.int64()), ("pick", pa.int32())])))], ["conv_id", "cost", "tail", "picks"])

    kind = solved.schema["conv_id"].dataType.simpleString()
    return grouped.mapInArrow(run, f"conv_id {kind}, cost long, tail string, picks array<struct<piece:long,pick:int>>")


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Conversations with an optional system turn, then user and assistant in turn, by the cheapest edits.

    Turns are taken by number, nulls first, equal numbers by role and text. A turn's first fault
    counts: blank, duplicate (role and text seen earlier in the conversation), truncated (doesn't end in ``.``, ``!`` or ``?``).
    Keeping a turn costs nothing, another role 1, deletion 2, a new empty turn 5, and a truncated
    turn that stays 5 more. Blank and duplicate turns are always deleted. Roles go by their first letter (s, u, a).
    Of equally cheap repairs the one whose edits (D, I, K, R) come first in ASCII order is taken.

    Returns a row for each conversation (``conv_id``, ``gaps`` in the turn numbers, ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` neighbours, ``cost``, ``audit``) and the repaired turns (``conv_id``, ``place`` and ``part``
    to sort by, ``role``, ``text``). A null text is blank; a null role is neither of the three; a null id is a conversation.

    All turns are sorted over all partitions and cut into pieces of bounded length, so a conversation of any
    length is solved by many tasks; only 32 numbers of each piece meet in one.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.col(role_col).cast("string").alias("role"),
                        F.col(text_col).cast("string").alias("text")).withColumn("row", F.monotonically_increasing_id())
    order = ["conv_id", "turn", "role", "text", "row"]
    # the row number only splits equal rows over partitions
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).drop("row").withColumn("place", F.monotonically_increasing_id()).checkpoint()

    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    marked = rows.select("conv_id", "place", "role", F.md5("text").alias("digest"), (F.coalesce(last, F.lit("")) == "").alias("blank"),
                         (~last.isin(".", "!", "?")).alias("open"))
    originals = marked.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("original"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marked = (marked.join(originals, "place", "left")
              .withColumn("duplicate", ~F.col("blank") & F.col("original").isNull())
              .withColumn("truncated", ~F.col("blank") & ~F.col("duplicate") & F.col("open"))
              .withColumn("code", (role + 4 * F.col("truncated").cast("int") + 8 * (F.col("blank") | F.col("duplicate")).cast("int"))))
    pieces = (marked.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("piece"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "code"))).alias("turns"),
                   *[F.count_if(c).alias(c) for c in ("blank", "duplicate", "truncated")])
              .withColumn("codes", F.col("turns.code")).withColumn("places", F.col("turns.place")).drop("turns").checkpoint())
    solved = _solve_pieces(pieces).checkpoint()
    chosen = _choose_paths(solved).checkpoint()
    same = F.col("p.conv_id").eqNullSafe(F.col("c.conv_id")) & (F.col("p.piece") == F.col("c.piece"))
    picks = chosen.select("conv_id", F.inline("picks"))
    audits = (solved.alias("p").join(picks.alias("c"), same)
              .select("p.conv_id", "p.piece", F.element_at("audits", F.col("pick") + 1).alias("audit"))).checkpoint()

    edits = (pieces.alias("p").join(audits.alias("c"), same)
             .select(F.inline(F.arrays_zip(F.col("places").alias("place"), F.regexp_extract_all("audit", F.lit("([Ii]*[DKRr])"), 1).alias("edit")))))
    named = F.when(F.col("letter").isin("R", "I"), "user").when(F.col("letter").isin("r", "i"), "assistant").otherwise(F.col("role"))
    repaired = (rows.join(edits, "place").select("conv_id", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("part", "letter"))
                .filter("letter not in ('', 'D')")
                .select("conv_id", "place", "part", named.alias("role"), F.when(F.lower("letter") == "i", "").otherwise(F.col("text")).alias("text")))
    closing = (chosen.select("conv_id", F.posexplode(F.split("tail", "")).alias("part", "letter")).filter("letter <> ''")
               .select("conv_id", F.lit((1 << 63) - 1).alias("place"), "part", F.when(F.col("letter") == "I", "user").otherwise("assistant").alias("role"),
                       F.lit("").alias("text")))

    def illegal(left: Column, right: Column) -> Column:
        """How often neighbours are not su, ua or au: each left role with the right one at the next place."""
        pairs = F.zip_with(left, F.slice(right, 2, F.greatest(F.size(right), F.lit(1))), lambda a, b: 4 * a + b)
        return F.size(F.filter(pairs, lambda p: ~p.isin(1, 6, 9)))

    roles = F.transform("codes", lambda c: c.bitwiseAND(3))
    ends = F.struct("piece", F.element_at("roles", 1).alias("first"), F.element_at("roles", -1).alias("last"))
    counts = (pieces.withColumn("roles", roles).withColumn("inner", illegal(F.col("roles"), F.col("roles"))).groupBy("conv_id")
              .agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "inner")], F.sort_array(F.collect_list(ends)).alias("ends")))
    between = illegal(F.col("ends.last"), F.col("ends.first"))
    numbers = rows.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    whole = audits.groupBy("conv_id").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "audit"))), lambda a: a["audit"]), "").alias("audit"))
    out = counts.withColumn("illegal", (F.col("inner") + between).cast("long")).drop("inner", "ends")
    for other in (numbers, chosen.select("conv_id", "cost", "tail"), whole):
        other = other.withColumnRenamed("conv_id", "other_id")
        out = out.join(other, F.col("conv_id").eqNullSafe(F.col("other_id"))).drop("other_id")
    audited = out.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.upper(F.concat("audit", "tail")).alias("audit"))
    return audited, repaired.unionByName(closing)


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``conv_id`` and ``sha256``.

    The lines of a conversation stream through one task in order, as the digest requires, but are never held together.
    """
    lines = repaired.select("conv_id", "place", "part", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None
        for batch in batches:
            done: list[tuple] = []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    digest, current = hashlib.sha256(line.encode()), conv
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.schema.field("conv_id").type),
                                              pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
            kind = batch.schema.field("conv_id").type
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return lines.mapInArrow(run, f"conv_id {lines.schema['conv_id'].dataType.simpleString()}, sha256 string")
