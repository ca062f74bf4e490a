"""Data quality, reconciliation and profiling operators.

Checks are aggregates: one pass over the data with ``count_if`` per rule,
unpivoted to a row per rule.  Only the one-row results reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .rows import top_k


@dataclass
class Rule:
    """A named data-quality rule: ``warn`` keeps failing rows, ``drop`` removes them, ``fail`` stops."""

    name: str
    predicate: Column
    action: str = "warn"


def passes(rule: Rule | Column, null_passes: bool = False) -> Column:
    """The rule's truth value with NULL mapped to fail (expectations) or pass (SQL CHECK)."""
    p = rule.predicate if isinstance(rule, Rule) else rule
    return F.coalesce(p, F.lit(null_passes))


class ExpectationFailed(Exception):
    pass


def apply_expectations(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Drop rows failing ``drop`` rules; a failing ``fail`` rule raises when rows are read.

    ``warn`` rules keep their rows (their counts come from ``expectation_report``).
    """
    out = df
    for r in rules:
        if r.action == "drop":
            out = out.filter(passes(r))
        elif r.action == "fail":
            # a filter, not a dropped column, so the optimizer cannot prune the check away
            out = out.filter(F.when(passes(r), F.lit(True))
                             .otherwise(F.raise_error(F.lit(f"expectation {r.name} failed"))))
    return out


def expectation_report(df: DataFrame, rules: list[Rule], null_passes: bool = False) -> DataFrame:
    """Passed and failed rows per rule in one pass: ``rule, passed, failed, failed_pct``."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    aggs += [F.count_if(passes(r, null_passes)).alias(f"__p{i}") for i, r in enumerate(rules)]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{r.name}', __p{i}" for i, r in enumerate(rules))
    long = one.selectExpr("__n", f"stack({len(rules)}, {stack}) as (rule, passed)")
    return long.select("rule", F.col("passed").cast("bigint").alias("passed"),
                       (F.col("__n") - F.col("passed")).alias("failed"),
                       F.round(F.try_divide(100.0 * (F.col("__n") - F.col("passed")), F.col("__n")), 4)
                       .alias("failed_pct"))


def _violations(not_null: list[str], checks: list[Rule]) -> list[tuple[str, Column]]:
    """(constraint name, violated) pairs: one ``not_null`` over all listed columns, then the CHECKs."""
    out = []
    if not_null:
        out.append(("not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in not_null])))
    out += [(r.name, ~passes(r, null_passes=True)) for r in checks]
    return out


def constraint_report(df: DataFrame, not_null: list[str], checks: list[Rule]) -> DataFrame:
    """Violations per table constraint; a CHECK passes on NULL, NOT NULL fails on it.

    ``write_allowed`` is true on every row only when no constraint is violated.
    """
    pairs = _violations(not_null, checks)
    aggs = [F.count_if(v).alias(f"__v{i}") for i, (_, v) in enumerate(pairs)]
    names = [n for n, _ in pairs]
    one = df.agg(*aggs)
    stack = ", ".join(f"'{n}', __v{i}" for i, n in enumerate(names))
    long = one.selectExpr(f"stack({len(names)}, {stack}) as (constraint_name, violations)")
    total = F.sum("violations").over(Window.partitionBy())
    return long.select("constraint_name", F.col("violations").cast("bigint").alias("violations"),
                       (total == 0).alias("write_allowed"))


def guard_constraints(df: DataFrame, not_null: list[str], checks: list[Rule]) -> DataFrame:
    """``df`` unchanged, but reading it fails as a whole if any row violates a constraint.

    The violation count is a one-row aggregate broadcast to every partition,
    so a single bad row anywhere stops the whole write before any file lands.
    """
    pairs = _violations(not_null, checks)
    bad = reduce(lambda a, b: a | b, [v for _, v in pairs])
    count = df.agg(F.count_if(bad).alias("__bad"))
    guarded = df.crossJoin(F.broadcast(count)).withColumn(
        "__ok", F.when(F.col("__bad") == 0, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("constraint violations: "), F.col("__bad").cast("string")))))
    return guarded.filter(F.col("__ok")).drop("__bad", "__ok")


def enforce_constraints(df: DataFrame, not_null: list[str], checks: list[Rule]) -> DataFrame:
    """Return ``df`` unchanged if every constraint holds; otherwise raise before any write."""
    report = constraint_report(df, not_null, checks)
    bad = [r for r in report.collect() if r["violations"] > 0]
    if bad:
        raise ExpectationFailed("constraints violated: " + ", ".join(
            f"{r['constraint_name']}={r['violations']}" for r in bad))
    return df


def quarantine(df: DataFrame, rules: list[Rule], as_of: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, quarantined); quarantined rows carry failed rule names and a time.

    Tagging keeps every copy of a bad row (a set difference would collapse them).
    """
    failed = F.filter(F.array(*[F.when(~passes(r), F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    tagged = df.withColumn("_failed_rules", failed)
    valid = tagged.filter(F.size("_failed_rules") == 0).drop("_failed_rules")
    bad = tagged.filter(F.size("_failed_rules") > 0).withColumns({
        "_quarantine_reason": F.array_join("_failed_rules", ","),
        "_quarantined_at": as_of if as_of is not None else F.current_timestamp()})
    return valid, bad


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys occurring more than once, with ``occurrences`` and ``distinct_versions`` (all columns).

    Keys are counted first, so only rows of repeated keys are compared as a whole.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
    counts = counts.select("occurrences", *[F.col(k).alias(f"__{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    versions = df.join(counts, same).select(*df.columns, "occurrences").distinct()
    return versions.groupBy(*keys, "occurrences").agg(F.count(F.lit(1)).alias("distinct_versions"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """NULL count and percent per column, in one aggregate pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__n"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__c{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', __c{i}" for i, c in enumerate(cols))
    long = one.selectExpr("__n", f"stack({len(cols)}, {stack}) as (column_name, null_count)")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("__n").alias("row_count"), F.col("null_count").cast("bigint").alias("null_count"),
                       F.round(F.try_divide(100.0 * F.col("null_count"), F.col("__n")), 4).alias("null_pct"))


def orphan_keys(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str,
                relation: str) -> DataFrame:
    """Child key values with no parent row (NULL counts as one orphan value), with row counts.

    Children are counted per key first, so the anti join moves one row per key.
    """
    counts = child.groupBy(F.col(child_col).alias("orphan_key")).agg(F.count(F.lit(1)).alias("child_rows"))
    parents = parent.select(F.col(parent_col).alias("orphan_key")).filter(F.col("orphan_key").isNotNull())
    out = counts.join(parents.distinct(), "orphan_key", "left_anti")
    return out.select(F.lit(relation).alias("relation"), "orphan_key", "child_rows")


def layer_counts(layers: dict[str, DataFrame], expected: dict[str, DataFrame | int | None]) -> DataFrame:
    """Row count per layer with an expected value (a number, a one-value DataFrame or None)."""
    parts = []
    for name, df in layers.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).withColumn("layer", F.lit(name))
        exp = expected.get(name)
        if isinstance(exp, DataFrame):
            row = row.crossJoin(exp.select(F.col(exp.columns[0]).cast("bigint").alias("expected")))
        else:
            row = row.withColumn("expected", F.lit(exp).cast("bigint"))
        parts.append(row)
    out = reduce(lambda a, b: a.unionByName(b), parts)
    return out.withColumn("ok", F.when(F.col("expected").isNull(), F.lit(None).cast("boolean"))
                          .otherwise(F.col("row_count") == F.col("expected")))


def reconcile_totals(left: DataFrame, right: DataFrame, by: str, measure_left: str, measure_right: str,
                     group_tolerance: float = 0.01, overall_pct_tolerance: float = 0.0001) -> DataFrame:
    """Compare sums per group and overall: absolute and percent delta with PASS / FAIL.

    Both sides are summed as decimals per group before joining (one grain).
    """
    lt = left.groupBy(by).agg(F.sum(measure_left).alias("silver_total"))
    rt = right.groupBy(by).agg(F.sum(measure_right).alias("gold_total"))
    per = lt.join(rt, by, "full_outer")
    overall = per.agg(F.sum("silver_total").alias("silver_total"), F.sum("gold_total").alias("gold_total")) \
        .withColumn(by, F.lit(None).cast(left.schema[by].dataType))
    rows = per.unionByName(overall.select(by, "silver_total", "gold_total"))
    rows = rows.withColumn("delta", F.coalesce("gold_total", F.lit(0)) - F.coalesce("silver_total", F.lit(0)))
    rows = rows.withColumn("pct_delta", F.try_divide(100.0 * F.col("delta").cast("double"),
                                                     F.col("silver_total").cast("double")))
    rows = rows.withColumn("pct_delta", F.when(F.col("silver_total") == 0, F.lit(None)).otherwise(F.col("pct_delta")))
    status = F.when(F.col(by).isNull(),
                    F.when(F.abs(F.coalesce("pct_delta", F.lit(0.0))) <= overall_pct_tolerance, "PASS").otherwise("FAIL")) \
        .otherwise(F.when(F.abs("delta") <= group_tolerance, "PASS").otherwise("FAIL"))
    return rows.withColumn("status", status)


def reconcile_rows(source: DataFrame, target: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """MATCH, MISMATCH, MISSING_IN_SOURCE or MISSING_IN_TARGET per key, with differing columns."""
    s = source.select(*keys, *cols).withColumn("__s", F.lit(True)).alias("s")
    t = target.select(*keys, *cols).withColumn("__t", F.lit(True)).alias("t")
    j = s.join(t, [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys], "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    result = (F.when(F.col("s.__s").isNull(), "MISSING_IN_SOURCE").when(F.col("t.__t").isNull(), "MISSING_IN_TARGET")
              .when(F.size(diffs) > 0, "MISMATCH").otherwise("MATCH"))
    return j.select(*[F.coalesce(F.col(f"s.{k}"), F.col(f"t.{k}")).alias(k) for k in keys],
                    result.alias("result"),
                    F.when(result == "MISMATCH", diffs).otherwise(F.array().cast("array<string>")).alias("diff_columns"))


def _key_range(keys: list[str], bits: int) -> Column:
    """One of ``2 ** bits`` ranges of hashed keys, or -1 if a key is NULL."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return F.when(present, F.shiftrightunsigned(F.xxhash64(*keys), 64 - bits)).otherwise(F.lit(-1))


def differing_ranges(source: DataFrame, target: DataFrame, keys: list[str], cols: list[str], bits: tuple[int, ...] = (10, 20)) -> DataFrame:
    """The ranges of hashed keys (``key_range``, of ``2 ** bits[-1]``) in which two tables differ, and -1 for NULL keys.

    Each table is summed up in ``2 ** bits[0]`` ranges first. The next level splits only the ranges whose
    row counts or 128-bit checksums differ.
    """
    checkpoint_root(source.sparkSession)
    values = [*keys, *cols]
    # the hash of a row skips NULLs, so their places are hashed too
    hashes = [F.xxhash64(F.lit(seed), *values, *[F.isnull(v) for v in values]) for seed in (0, 1)]
    sums = [F.lit(1), *[part for h in hashes for part in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]]
    names = [f"sum_{i}" for i in range(len(sums))]
    found, above = None, 0
    for level in bits:
        sides = []
        for sign, rows in ((1, source), (-1, target)):
            rows = rows.select(*values)
            if found is not None:
                rows = rows.join(F.broadcast(found), _key_range(keys, above) == F.col("key_range"), "left_semi")
            sides.append(rows.groupBy(_key_range(keys, level).alias("key_range"))
                         .agg(*[(F.sum(x) * sign).alias(n) for x, n in zip(sums, names)]))
        net = sides[0].unionByName(sides[1]).groupBy("key_range").agg(*[F.sum(n).alias(n) for n in names])
        unequal = reduce(lambda a, b: a | b, [F.col(n) != 0 for n in names])
        found, above = net.filter(unequal & (F.col("key_range") >= 0)).select("key_range").checkpoint(), level
    return found.unionByName(source.sparkSession.range(1).select(F.lit(-1).cast("bigint").alias("key_range")))


def reconcile_stored(source: DataFrame, target: DataFrame, keys: list[str], cols: list[str], bits: tuple[int, ...] = (10, 20)) -> DataFrame:
    """:func:`reconcile_rows` for two stored tables that hardly differ: only rows in differing key ranges are shuffled.

    Both tables are read once for each level of checksums and once more for the result, so this pays where
    scans are cheap and shuffles aren't. ``keys`` identify a row on each side. At most ``2 ** bits[-1]`` ranges are broadcast.
    """
    differing = F.broadcast(differing_ranges(source, target, keys, cols, bits))
    place = _key_range(keys, bits[-1]) == F.col("key_range")
    equal = source.join(differing, place, "left_anti").select(
        *keys, F.lit("MATCH").alias("result"), F.array().cast("array<string>").alias("diff_columns"))
    return equal.unionByName(reconcile_rows(source.join(differing, place, "left_semi"), target.join(differing, place, "left_semi"), keys, cols))


def compare_tables(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows, columns, distinct keys, duplicate-key groups and one-sided keys of two tables."""
    def side(df: DataFrame, other: DataFrame, name: str) -> DataFrame:
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
        only = per_key.join(other.select(*keys).distinct(), keys, "left_anti").agg(
            F.count(F.lit(1)).alias("keys_only_here"))
        stats = per_key.agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_keys"),
                            F.count_if(F.col("__n") > 1).alias("duplicate_key_groups"))
        return stats.crossJoin(only).select(F.lit(name).alias("side"),
                                            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                                            F.lit(len(df.columns)).alias("column_count"),
                                            "distinct_keys", "duplicate_key_groups", "keys_only_here")
    return side(left, right, "left").unionByName(side(right, left, "right"))


def key_skew(df: DataFrame, key: str) -> DataFrame:
    """Distinct keys, min / max / mean / stddev of per-key counts, max over mean and the hottest key."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    return counts.agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.min("__n").alias("min_count"),
        F.max("__n").alias("max_count"), F.avg("__n").alias("mean_count"),
        F.stddev_samp("__n").alias("stddev_count"),
        (F.max("__n") / F.avg("__n")).alias("skew_ratio"),
        F.min_by(F.col(key), F.struct(-F.col("__n"), F.col(key))).alias("top_key"),
        (F.max("__n") / F.sum("__n")).alias("top_share"))


def hot_keys(df: DataFrame, key: str, top_n: int = 20) -> DataFrame:
    """The ``top_n`` most frequent values of ``key``, NULL included, with their share of rows and ratio to the mean."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
    whole = counts.agg(F.sum("row_count").alias("__rows"), F.avg("row_count").alias("__mean"))
    top = top_k(counts, [F.desc("row_count"), F.asc_nulls_first("key_value")], top_n)
    return top.crossJoin(F.broadcast(whole)).select(
        "rank", "key_value", "row_count", (F.col("row_count") / F.col("__rows")).alias("row_share"),
        (F.col("row_count") / F.col("__mean")).alias("ratio_to_mean"))


def partition_skew(df: DataFrame) -> DataFrame:
    """Rows per physical partition, empty partitions included, with a summary on every row.

    Partition ids come from ``spark_partition_id``; the empty ones are filled
    from a range of all ids, so no data leaves the executors.
    """
    n = df.rdd.getNumPartitions()
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    ids = df.sparkSession.range(n).select(F.col("id").cast("int").alias("partition_id"))
    per = ids.join(counts, "partition_id", "left").fillna({"rows": 0})
    w = Window.partitionBy()
    return per.select("partition_id", "rows",
                      F.min("rows").over(w).alias("min_rows"), F.max("rows").over(w).alias("max_rows"),
                      F.avg("rows").over(w).alias("mean_rows"), F.stddev_samp("rows").over(w).alias("stddev_rows"),
                      F.try_divide(F.max("rows").over(w), F.avg("rows").over(w)).alias("max_over_mean"))


def profile(df: DataFrame) -> DataFrame:
    """Per column: type, row count, non-NULL and NULL counts, exact distinct count, min and max.

    Counts, minimum and maximum (by each type's own order) come from one
    wide aggregate.  Exact distinct counts come from one narrow stream of
    (column, value text) pairs: ``distinct`` combines them map-side, so a
    shuffle carries each partition's distinct values once, instead of one
    expanded copy of every row per column.  Value text is the type's string
    form, which is one-to-one for every type here.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"__nn{i}"),
                 F.min(F.col(c)).cast("string").alias(f"__mn{i}"), F.max(F.col(c)).cast("string").alias(f"__mx{i}")]
    one = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stack = ", ".join(f"{i}, '{c}', '{types[c]}', __nn{i}, __mn{i}, __mx{i}" for i, c in enumerate(cols))
    long = one.selectExpr("__n", f"stack({len(cols)}, {stack}) as (__i, column_name, data_type, non_null, "
                                 "min_value, max_value)")
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("__i"), F.col(c).cast("string").alias("__v"))
                                         for i, c in enumerate(cols)])))
    distinct = (pairs.filter(F.col("__v").isNotNull()).distinct()
                .groupBy("__i").agg(F.count(F.lit(1)).alias("distinct_values")))
    out = long.join(F.broadcast(distinct), "__i", "left").fillna({"distinct_values": 0})
    return out.select("column_name", "data_type", F.col("__n").alias("row_count"), "non_null",
                      (F.col("__n") - F.col("non_null")).alias("nulls"), "distinct_values", "min_value", "max_value")


def collation_audit(df: DataFrame, col: str) -> DataFrame:
    """Values equal ignoring case but spelled differently, and rows a binary join would split."""
    spell = df.filter(F.col(col).isNotNull()).groupBy(F.lower(col).alias("name_key"), col) \
        .agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("name_key").orderBy(F.desc("__n"), F.asc(col))
    ranked = spell.withColumn("__r", F.row_number().over(w))
    return ranked.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("__n").alias("row_count"),
        (F.sum("__n") - F.sum(F.when(F.col("__r") == 1, F.col("__n")))).alias("rows_lost")) \
        .filter(F.col("spellings") > 1)


def threshold_alerts(df: DataFrame, alerts: dict[str, tuple[Column, Column, Column]]) -> DataFrame:
    """Evaluate alert rules as one-row aggregates: ``alert_name, value, extra, fired``.

    Each alert is (value aggregate, extra aggregate, fired predicate over ``value``).
    """
    parts = []
    for name, (value, extra, fired) in alerts.items():
        row = df.agg(value.cast("bigint").alias("value"), extra.cast("double").alias("extra"))
        parts.append(row.select(F.lit(name).alias("alert_name"), "value", "extra", fired.alias("fired")))
    return reduce(lambda a, b: a.unionByName(b), parts)
