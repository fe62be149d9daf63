"""Jobs that write the model tables and audit reports for the price study."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.checks import require_same_row_count
from forecourt.plans.descriptions import (
    STOP_LISTS,
    TextModels,
    compute_score_distributions,
)
from forecourt.plans.matching import Matching
from forecourt.plans.model_table import FallbackMatcher, build_model_table, summarize
from forecourt.reporting import log_metrics, safe_ratio
from forecourt.session import run_concurrently
from forecourt.sources.lake import Lake


def write_model_table(lake: Lake) -> None:
    """Overwrite the model table, rejecting the write if enrichment changed the row count."""
    matching = Matching.of(lake.read_spread("warehouse_ads"), lake)
    model_df = build_model_table(matching)
    lake.model_table.replace(
        model_df,
        check=lambda metrics: require_same_row_count(
            "the catalog join", matching.n_ads, metrics["rows"]
        ),
    )
    log_metrics("model_table", **summarize(lake.model_table.read()).first().asDict())


def model_table_build(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the study's ads with treatment, catalog match, specifications and text features."""
    lake = Lake.open(spark, data_dir, lake_dir)
    write_model_table(lake)
    return lake.model_table.read()


def model_table_rescue(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write a second version of the model table, retrying unmatched ads with aliases.

    The base model table is built first if it does not exist.
    """
    lake = Lake.open(spark, data_dir, lake_dir)

    def get_or_build_model_table() -> DataFrame:
        if not lake.model_table.is_written():
            write_model_table(lake)
        return lake.model_table.read()

    model_df, matcher = run_concurrently(
        spark,
        get_or_build_model_table,
        lambda: FallbackMatcher(lake.read("spec_catalog"), lake.read("model_rules")),
    )
    matched_count = F.count_if(F.col("match_confirmado") == 1)
    row_count, matched_before = model_df.agg(F.count("*"), matched_count).first()
    write_metrics = lake.rescued_model_table.replace(
        matcher.apply(model_df, matcher.search(model_df)),
        check=lambda metrics: require_same_row_count(
            "the catalog join", row_count, metrics["rows"]
        ),
        matched=matched_count,
    )
    new_matches = write_metrics["matched"] - matched_before
    match_rate = safe_ratio(write_metrics["matched"], row_count)
    log_metrics("model_table_rescued", rescued=new_matches, match_rate=match_rate)
    return lake.rescued_model_table.read()


def text_positivity_audit(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report whether descriptions alone identify dealers, with term importance and score overlap."""
    lake = Lake.open(spark, data_dir, lake_dir)
    models = TextModels.train(
        lake.read_spread("warehouse_ads"), lake.read("stop_words")
    )
    scores = models.test_scores()

    def publish_and_collect(name: str, df: DataFrame) -> list[Row]:
        return sorted(lake.publish_report(name, df).collect())

    audit_results, terms, bins = run_concurrently(
        spark,
        lambda: lake.publish_report("text_positivity_audit", models.verdicts(scores)),
        lambda: publish_and_collect("dealer_term_importance", models.telltale_terms()),
        lambda: publish_and_collect(
            "propensity_overlap", compute_score_distributions(scores)
        ),
    )
    for name in STOP_LISTS:
        log_metrics(
            "text_audit",
            stop_list=name,
            terms={row.term: row.importance for row in terms if row.stop_list == name},
            ads_per_score_bin={
                label: [
                    row.n for row in bins if (row.stop_list, row.label) == (name, label)
                ]
                for label in (0, 1)
            },
        )
    return audit_results
