"""Compare each deterministic job and report against a SQL or brute-force reference."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from forecourt.definitions import SqlDefinitions
from forecourt.registry import JOBS, REPORTS
from tests.brute_force import ReferenceCrawler
from tests.support import assert_same_rows, collect_rows

QUERIES = JOBS | REPORTS
SQL_DEFINITIONS = SqlDefinitions()
QUERIES_WITH_SQL_REFERENCE = [name for name in QUERIES if name in SQL_DEFINITIONS]
QUERIES_WITH_PYTHON_REFERENCE = [
    name for name in QUERIES if hasattr(ReferenceCrawler, name)
]

# Together, these queries cover every operator that behaves differently on a large table.
SIZE_SENSITIVE_QUERIES = [
    "clean_listings",
    "refresh_stop_pages",
    "fuzzy_catalog_match",
    "undervalued_ads",
    "category_frequencies",
    "top_brand_price_boxes",
    "url_id_lookup",
]

# On empty input, these queries still return rows or follow a separate code path.
EMPTY_INPUT_QUERIES = [
    "warehouse_merge",
    "refresh_detail_history",
    "refresh_replay_by_day",
    "detail_pass_resume",
    "model_table_summary",
    "cleaning_filter_audit",
    "id_coverage",
    "raw_null_report",
    "raw_price_summary",
    "raw_price_histogram",
    "price_parser_comparison",
    "plausibility_counts",
    "dealer_price_gap",
    "year_cut_positivity",
    "confounder_auc",
    "warehouse_profile",
    "catalog_duplicate_check",
    "description_tfidf",
]


@pytest.fixture
def expected(folders, sql_answers, crawler):
    def get_expected_rows(name: str, tables: str) -> list[dict]:
        if name in QUERIES_WITH_SQL_REFERENCE:
            return sql_answers(folders[tables]).rows(name)
        return getattr(crawler(folders[tables]), name)()

    return get_expected_rows


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Queries run concurrently as small jobs leave cores idle."""

    def run_query(name: str, tables: str) -> list[dict]:
        return collect_rows(QUERIES[name](spark, folders[tables]))

    selected_items = [
        item for item in request.session.items if item.function is test_result
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(run_query, **item.callspec.params) for item in selected_items
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, tables",
    [
        *product(
            QUERIES_WITH_SQL_REFERENCE + QUERIES_WITH_PYTHON_REFERENCE,
            ["awkward", "medium"],
        ),
        *product(EMPTY_INPUT_QUERIES, ["empty"]),
    ],
)
def test_result(request, results, expected, name, tables):
    assert_same_rows(results[request.node].result(), expected(name, tables))


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_result_without_broadcasts(spark, folders, expected, as_if_large, name):
    assert_same_rows(
        QUERIES[name](spark, folders["awkward"]), expected(name, "awkward")
    )


def test_sql_definition_runs_as_single_statement(folders, sql_answers):
    reference = sql_answers(folders["small"])
    rows = reference.connection.execute(
        SQL_DEFINITIONS.statement("warehouse_merge")
    ).fetchall()
    assert sorted(rows) == sorted(
        tuple(row.values()) for row in reference.rows("warehouse_merge")
    )
