"""Test physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from forecourt.operators.clustered import ClusteredTable
from forecourt.operators.keyed import upsert
from forecourt.operators.lookup import BROADCAST_BYTES_CONF, LookupTable
from forecourt.registry import REPORTS
from forecourt.sources import lake


@pytest.fixture
def plan_of(spark, folders, monkeypatch, capsys):
    """Return a helper that explains a DataFrame or report, with small-input handling disabled."""
    monkeypatch.setattr(lake, "SMALL_INPUT_BYTES_PER_CORE", 0)

    def explain(query: str | DataFrame) -> str:
        (
            REPORTS[query](spark, folders["small"]) if isinstance(query, str) else query
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "report",
    [
        "extract_tiles",
        "extract_details",
        "extract_sellers",
        "search_fetch_audit",
        "element_search",
    ],
)
def test_pages_are_parsed_once_and_before_any_shuffle(plan_of, report):
    _, upstream_plan = plan_of(report).split("ArrowEvalPython")
    assert "Exchange" not in upstream_plan


@pytest.mark.parametrize(
    "report", ["parse_listing_fields", "fuzzy_catalog_match", "description_tfidf"]
)
def test_wide_rows_are_not_shuffled(plan_of, report):
    assert not re.search(r"\bExchange", plan_of(report))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("ads_per_year")
    assert (
        "GreaterThanOrEqual(anio,2000)" in plan
        and "ReadSchema: struct<anio:bigint>" in plan
    )


def test_top_terms_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 300, Partial", plan_of("description_vocabulary")
    )


def test_clustered_table_scans_only_matching_key_ranges(spark, plan_of):
    history = ClusteredTable(
        spark.range(100_000).selectExpr("id", "string(id) AS note"), "id"
    )
    matched_df = history.matching(
        spark.createDataFrame([(7,), (7,), (90_000,), (-1,)], "id long")
    )
    plan = plan_of(matched_df)
    assert (
        "Or(" in plan
        and "LessThanOrEqual(id," in plan
        and not re.search(r"\bExchange", plan)
    )
    assert sorted(matched_df.collect()) == [(7, "7"), (90_000, "90000")]


def test_upsert_with_few_changes_does_not_shuffle_full_rows(spark, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    target_df, batch_df = (
        spark.range(n).selectExpr("id", "id price", "'' text") for n in (900, 999)
    )
    assert not re.search(
        r"\bExchange", plan_of(upsert(target_df, batch_df, ["id"], ["price"]))
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, plan_of, configure):
    lookup = LookupTable(spark.range(1000), ["id"])
    df = spark.range(5000)
    configure({BROADCAST_BYTES_CONF: lookup.figures["bytes"]})
    assert "BroadcastHashJoin" in plan_of(lookup.attach(df, "inner"))
    configure({BROADCAST_BYTES_CONF: lookup.figures["bytes"] - 1})
    assert "Broadcast" not in plan_of(lookup.attach(df, "inner"))
