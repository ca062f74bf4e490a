"""Physical-plan checks: pushed filters, pruned columns, checked broadcasts, partial top-k, no row expansion."""

from __future__ import annotations

from ledgerline.plans import cards, diagnostics, regulatory


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_a_partial_group_limit_and_dimension_is_broadcast(spark, sf001):
    p = plan(cards.category_spend(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "BroadcastHashJoin" in p
    card_scan = [line for line in p.splitlines() if "card_txns.parquet" in line][0]
    assert "cardholder_name" not in card_scan and "auth_code" not in card_scan


def test_exact_profile_does_not_expand_rows_per_column(spark, sf001):
    assert "Expand" not in plan(diagnostics.table_profile(spark, sf001))


def test_facts_are_merged_with_versions_not_paired(spark, sf001):
    p = plan(regulatory.regulatory_marts(spark, sf001))
    assert not [line for line in p.splitlines() if "Join" in line and "__START_AT" in line]


def test_global_numbering_uses_range_partitions(spark, sf001):
    df = cards.seed_then_merge_split(spark, sf001)
    p = plan(df)
    assert "Window [row_number()" not in p or "windowspecdefinition(__pid" not in p
    assert df.select("row_no").distinct().count() == df.count()
