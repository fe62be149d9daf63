"""Test DataFrame operators against NumPy and plain Python, mostly on large-table code paths."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators import (
    checks,
    columns,
    distributions,
    forests,
    lookup,
    quantiles,
)
from forecourt.operators.distributions import (
    box_statistics,
    density_curve,
    histogram,
    roc_auc,
)
from forecourt.operators.frequencies import collapse_rare_categories, value_counts
from forecourt.operators.fuzzy_join import FuzzyIndex
from forecourt.operators.impute import Imputer, impute
from forecourt.operators.keyed import keep_first, upsert
from forecourt.operators.least_squares import fit_treatment_coefficient
from forecourt.operators.lookup import LookupTable, skew_join
from forecourt.operators.ordered import (
    SLICE_COLUMN,
    add_row_numbers,
    rank_within_groups,
    running_total,
)
from forecourt.plans.descriptions import TEXT_FOREST_PARAMS
from tests.brute_force import similarity
from tests.support import assert_same_rows, collect_column_by_key


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_null_safe_join(spark, as_if_large, how):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 5 != 0, F.col("id") % 70)
    df = spark.range(0, 600, 1, 6).withColumn("key", key)
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "c"), (1, "d"), (99, "e")], "key long, v string"
    )
    expected_df = df.join(lookup_df, df.key.eqNullSafe(lookup_df.key), how).drop(
        lookup_df.key
    )
    assert_same_rows(LookupTable(lookup_df, ["key"]).attach(df, how), expected_df)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_handles_hot_keys_on_either_side(spark, as_if_large, how):
    def make_df(id_col: str, **rows_per_key: int):
        return spark.createDataFrame(
            list(enumerate(Counter(rows_per_key).elements())), [id_col, "key"]
        )

    left = make_df("a", hot_left=40, hot_right=2, hot_both=12, cold=1, unmatched=30)
    right = make_df("b", hot_left=2, hot_right=40, hot_both=17, cold=3, orphan=30)
    assert_same_rows(
        skew_join(left, right, ["key"], how, identities=("a", "b")),
        left.join(right, "key", how),
    )


@pytest.mark.parametrize(
    "n_left, n_right", [(3_000, 3_000), (300_000, 5), (5, 300_000)]
)
def test_skew_join_distributes_single_partition_hot_key(
    spark, configure, n_left, n_right
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    left, right = (
        spark.range(0, n_rows, 1, 1).selectExpr(
            f"id AS {id_col}", "sign(id + 1) AS key"
        )
        for id_col, n_rows in (("a", n_left), ("b", n_right))
    )
    joined_df = skew_join(left, right, ["key"], "left", identities=("a", "b"))
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == n_left * n_right
        and max(partition_sizes) < sum(partition_sizes) / 6
    )


def test_large_lookup_shuffles_only_infrequent_keys(
    spark, configure, monkeypatch, capsys
):
    configure({lookup.BROADCAST_BYTES_CONF: 1000})
    monkeypatch.setattr(lookup, "HEAD_KEYS", 10)
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(-(F.col("id") % 4))
    df = spark.range(400).withColumn("key", key)
    lookup_df = (
        df.filter("key != 8")
        .groupBy("key")
        .agg(F.count("*").alias("n"), F.min("id").alias("v"))
    )
    joined_df = lookup.join_by_key_frequency(df, lookup_df, ["key"], "n")
    joined_df.explain()
    assert re.search(
        r"Union\n.*\n.*BroadcastHashJoin .* Inner", capsys.readouterr().out
    )
    assert_same_rows(joined_df, df.join(lookup_df.drop("n"), "key", "left"))


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.createDataFrame([("hot",)] * 6400, ["key"]).repartition(32)
    joined_df = LookupTable(
        spark.createDataFrame([("hot", 1)], "key string, v int"), ["key"]
    ).attach(skewed_df)
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6400 and max(partition_sizes.values()) < 2400


def test_keep_first_returns_earliest_row_including_nulls(spark):
    df = spark.createDataFrame(
        [(1, 2, "late"), (1, 1, None), (2, 5, "only")], "id int, at int, v string"
    )
    assert collect_column_by_key(keep_first(df, ["id"], ["at"]), "id", "v") == {
        1: None,
        2: "only",
    }


@pytest.mark.parametrize(
    "update, matched", [(None, (2, None, "new")), (["price"], (2, None, "old"))]
)
def test_upsert(spark, update, matched):
    schema = "id int, price int, title string"
    target_df = spark.createDataFrame([(1, 10, "kept"), (2, 20, "old")], schema)
    batch_df = spark.createDataFrame([(2, None, "new"), (3, 30, None)], schema)
    merged_df = upsert(target_df, batch_df, ["id"], update)
    assert sorted(merged_df.collect()) == [(1, 10, "kept"), matched, (3, 30, None)]
    assert_same_rows(upsert(merged_df, batch_df, ["id"], update), merged_df)


def test_ranks_are_consecutive_across_slices(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (i, rng.choice("aaaaaabc"), rng.choice([5, 5, 5, rng.randrange(99)]))
        for i in range(900)
    ]
    ranked_df = rank_within_groups(
        spark.createDataFrame(rows, "id int, g string, v int"),
        ["g"],
        [-F.col("v"), "id"],
    )
    ranks = Counter()
    group_sizes = Counter(group for _, group, _ in rows)
    expected = []
    for row in sorted(rows, key=lambda row: (-row[2], row[0])):
        ranks[row[1]] += 1
        expected.append((*row, ranks[row[1]], group_sizes[row[1]]))
    assert sorted(ranked_df.collect()) == sorted(expected)


def test_rows_are_numbered_without_gaps(spark, as_if_large):
    numbered_df = add_row_numbers(spark.range(0, 5000, 1, 7), [-F.col("id")])
    assert sorted(numbered_df.collect()) == [(i, 5000 - i) for i in range(5000)]
    assert add_row_numbers(spark.range(0), ["id"]).collect() == []


def test_ranks_are_stable_after_shuffle_output_loss(spark, as_if_large):
    ranked_df = rank_within_groups(
        spark.range(0, 5000, 1, 7).withColumn("g", F.lit("all")), ["g"], ["id"]
    )
    spark_env = spark.sparkContext._jsc.sc().env()
    for _ in range(2):
        assert sorted(ranked_df.collect()) == [
            (i, "all", i + 1, 5000) for i in range(5000)
        ]
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(4)
    groups = {
        "one": [7.0],
        "apart": [1.0, 1e19],
        "signed": rng.normal(0, 50, 501).tolist(),
        "dense": (1e9 + rng.integers(0, 300, 400)).tolist(),
        "ties": [0.0] * 70 + [-0.0, 3.0] * 15,
    }
    probabilities = {"least": 0, "q1": 0.25, "odd": 0.37, "median": 0.5, "most": 1}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts_df = value_counts(
        spark.createDataFrame(rows, "g string, v double"), "v", ["g"]
    )
    actual = {
        name: values
        for name, *values in quantiles.exact_quantiles(
            counts_df, "v", ["g"], probabilities
        ).collect()
    }
    assert actual == {
        name: pytest.approx(
            np.quantile(values, list(probabilities.values())).tolist(), rel=1e-12
        )
        for name, values in groups.items()
    }


@pytest.mark.parametrize(
    "median", [quantiles.exact_median, quantiles.few_values_median]
)
@pytest.mark.parametrize("erase, ungrouped", [(True, None), (False, 5)])
def test_weighted_median_imputation(spark, median, erase, ungrouped):
    rows = [
        (1, "a", 1.0, 3),
        (2, "a", 2.0, 1),
        (3, "a", 8.0, 2),
        (4, "a", None, 9),
        (5, "b", None, 1),
    ]
    df = spark.createDataFrame(
        [*rows, (6, None, 5.0, 1)], "id int, g string, v double, n long"
    )
    imputed_df = impute(
        df, [Imputer("v", median, ("g",), erase_ungrouped=erase)], weight="n"
    )
    assert collect_column_by_key(imputed_df, "id", "v") == {
        1: 1,
        2: 2,
        3: 8,
        4: 1.5,
        5: None,
        6: ungrouped,
    }


def test_mode_imputation_uses_smallest_tied_value_or_default(spark):
    rows = enumerate([("a", "z"), ("a", "x"), ("a", None), ("b", None)])
    df = spark.createDataFrame(
        [(i, *row) for i, row in rows], "id int, g string, v string"
    )
    imputed_df = impute(df, [Imputer("v", quantiles.mode, ("g",), default="d")])
    assert collect_column_by_key(imputed_df, "id", "v") == {
        0: "z",
        1: "x",
        2: "x",
        3: "d",
    }


def test_collapses_rare_categories(spark):
    df = spark.createDataFrame([(v,) for v in "aaabbc"], "v string")
    assert Counter(
        v for (v,) in collapse_rare_categories(df, "v", 3, "other").collect()
    ) == {"a": 3, "other": 3}


def test_constant_group_has_unit_width_histogram_and_no_density_curve(spark):
    df = spark.createDataFrame(
        [("flat", 3.0)] * 2 + [("wide", 0.0), ("wide", 2.0), ("wide", 4.0)], ["g", "v"]
    )
    assert sorted(histogram(df, "v", ["g"], 2).collect()) == [
        ("flat", 0, 2.5, 3, 0, 0),
        ("flat", 1, 3, 3.5, 2, 2),
        ("wide", 0, 0, 2, 1, 1 / 6),
        ("wide", 1, 2, 4, 2, 1 / 3),
    ]
    assert {row.g for row in density_curve(df, "v", ["g"], 5).collect()} == {"wide"}


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = spark.createDataFrame([("g", v) for v in (1, 1, 1, 101)], "g string, v int")
    assert box_statistics(df, "v", ["g"]).first() == ("g", 4, 1, 1, 26, 1, 26, 1, 101)


def test_roc_auc_matches_pairwise_reference(spark, as_if_large):
    rng = random.Random(6)
    rows = [("g", rng.randrange(-20, 300) / 7, rng.randrange(2)) for _ in range(400)]
    df = spark.createDataFrame(
        [*rows, ("no negatives", 1.0, 1)], ["g", "score", "label"]
    )
    pair_scores = [
        (p > n) + (p == n) / 2 for _, p, a in rows if a for _, n, b in rows if not b
    ]
    actual = collect_column_by_key(roc_auc(df, "score", "label", ["g"]), "g", "auc")
    assert actual == {
        "g": pytest.approx(np.mean(pair_scores), rel=1e-12),
        "no negatives": None,
    }


def test_roc_auc_distributes_narrow_score_range_across_slices(
    spark, as_if_large, monkeypatch
):
    slice_sizes = []

    def running_total_spy(sliced_df, *args):
        slice_sizes.extend(
            n for _, n in sliced_df.groupBy(SLICE_COLUMN).count().collect()
        )
        return running_total(sliced_df, *args)

    monkeypatch.setattr(distributions, "running_total", running_total_spy)
    scores_df = spark.range(20_000).selectExpr(
        "'g' g", "0.05D + id / 4e6 score", "id % 2 label"
    )
    assert roc_auc(scores_df, "score", "label", ["g"]).first().auc == pytest.approx(
        0.50005
    )
    assert max(slice_sizes) < 5_000


@pytest.mark.parametrize("cutoff", [40, 67, 82, 100])
def test_fuzzy_index_matches_brute_force(spark, cutoff):
    rng = random.Random(cutoff)
    alphabet = "aabcdeñ012  "
    choices = {
        "".join(rng.choices(alphabet, k=rng.randrange(1, 26))) for _ in range(120)
    }

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(6)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    keys = {add_typos(choice) for choice in sorted(choices) * 3}
    expected = []
    for key in filter(str.strip, keys):
        neg_score, choice = min(
            (-similarity(key, choice), choice) for choice in choices
        )
        expected += (
            [{"key": key, "name": choice, "score": -neg_score}]
            if -neg_score >= cutoff
            else []
        )

    def make_df(values: set[str], column: str):
        return spark.createDataFrame(
            [(value,) for value in [*values, None]], f"{column} string"
        )

    index = FuzzyIndex(make_df(choices, "name"), "name", cutoff)
    assert_same_rows(index.best_match(make_df(keys, "key"), "key"), expected)


def test_fuzzy_match_cutoff_is_inclusive(spark):
    common_chars = "".join(map(chr, range(0x430, 0x430 + 41)))
    variants = [
        "".join(
            c + "xy"[side] * (i % 4 == 2 * side and i < 36)
            for i, c in enumerate(common_chars)
        )
        for side in (0, 1)
    ]
    keys_df, choices_df = (
        spark.createDataFrame([(text,)], [column])
        for text, column in zip(variants, ("key", "name"))
    )
    assert (
        FuzzyIndex(choices_df, "name", 82).best_match(keys_df, "key").first().score
        == 82
    )


@pytest.mark.parametrize("direct_levels", [100, 0], ids=["direct", "iterative"])
class TestLeastSquares:
    SCHEMA = (
        "model string, year int, gearbox string, km double, dealer int, price double"
    )

    @pytest.fixture
    def fit(self, spark, direct_levels):
        def fit_coefficient(rows: list[tuple]) -> float | None:
            df = spark.createDataFrame(rows, self.SCHEMA)
            factors = [["model"], ["year"], ["gearbox"]]
            return fit_treatment_coefficient(
                df, "price", "dealer", ["km"], factors, direct_levels
            ).coefficient

        return fit_coefficient

    def test_matches_numpy_lstsq(self, fit):
        rng = random.Random(7)
        rows = [("lone", 2010, "lone", 5.0, 1, 15.0)]
        for _ in range(300):
            year = rng.randrange(2010, 2013)
            km = rng.uniform(0, 3e5)
            dealer = int(rng.random() < 0.2 * (year - 2009))
            price = (
                16 + 0.07 * dealer + 0.1 * (year - 2010) - km / 1e6 + rng.gauss(0, 0.1)
            )
            rows.append(
                (
                    rng.choice([None, *"abcdefg"]),
                    year,
                    rng.choice([None, "a"]),
                    km,
                    dealer,
                    price,
                )
            )
        indicators = [
            [row[f] == level for row in rows]
            for f in range(3)
            for level in {r[f] for r in rows}
        ]
        km, dealer, price = np.array([row[3:] for row in rows]).T
        coefficients = np.linalg.lstsq(
            np.array([dealer, km / 1e5, *indicators]).T, price
        )[0]
        assert fit(rows) == pytest.approx(coefficients[0], rel=1e-8)

    def test_fits_when_each_factor_combination_has_distinct_model(self, fit):
        rows = [
            (f"m{i // 2}", 2010, None, 5.0, i % 2, i // 2 + 0.25 * (i % 2))
            for i in range(12)
        ]
        assert fit(rows) == pytest.approx(0.25)

    def test_collinear_treatment_has_no_coefficient(self, fit):
        rows = [
            ("ab"[i % 2], 2010 + i % 3, None, 0.0, int(i % 3 == 1), 16 + i / 7)
            for i in range(30)
        ]
        assert fit(rows) is None


def test_single_forest_trains_on_all_rows_of_large_dataset(spark):
    signal = (F.col("id") % 10).alias("signal")
    noise = (F.col("id") % 7).alias("noise")
    label = (F.pmod(F.xxhash64("id"), 10) < signal).cast("int").alias("high")
    df = spark.range(30_000).select("id", signal, noise, label, F.lit("all").alias("g"))
    df = VectorAssembler(inputCols=["signal", "noise"], outputCol="features").transform(
        df
    )
    forest = forests.Forest.train(
        df.filter("id < 25000"), "id", "high", **TEXT_FOREST_PARAMS
    )
    assert len(forest.model.trees) == 100 and forest.model.getSeed() == 42
    for tree in forest.model.trees:
        assert tree._java_obj.rootNode().impurityStats().count() == pytest.approx(
            25_000, rel=0.05
        )
    assert forest.importances(2)[0] > 0.9
    holdout_df = forest.predict(df.filter("id >= 25000"), "score")
    model_auc, optimal_auc = (
        roc_auc(holdout_df, column, "high", ["g"]).first().auc
        for column in ("score", "signal")
    )
    assert model_auc > optimal_auc - 0.01


def test_training_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    def get_partition_sizes(_, train_df) -> list[int]:
        return [
            n for _, n in train_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    monkeypatch.setattr(forests.RandomForestRegressor, "fit", get_partition_sizes)
    for n_rows in (600_000, 2_400_000):
        df = spark.range(n_rows).selectExpr("id", "id % 2 AS odd", "id AS features")
        partition_sizes = forests.Forest.train(
            df, "id", "odd", **TEXT_FOREST_PARAMS
        ).model
        assert sum(partition_sizes) == n_rows and max(partition_sizes) < 52_000


def test_data_checks_raise_descriptive_errors(spark):
    df = spark.createDataFrame([(1, 0), (1, 2), (2, None)], "id int, flag int")
    with pytest.raises(checks.DataCheckError, match="2 rows have a flag outside"):
        checks.require_domain(df, "flag", (0, 1))
    with pytest.raises(checks.DataCheckError, match="from 3 to 4"):
        checks.require_same_row_count("a join", 3, 4)


def test_coerce_numbers_handles_mixed_input_types(spark):
    df = spark.createDataFrame(
        [("1.5", 2, float("nan")), ("x", None, 3.0)], "a string, b int, c double"
    )
    coerced_df = columns.coerce_numbers(
        df, StructType.fromDDL("a double, b double, c double")
    )
    assert coerced_df.collect() == [(1.5, 2.0, None), (None, None, 3.0)]
