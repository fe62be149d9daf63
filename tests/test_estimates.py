"""Check samples, sketches and models against their error bounds and holdout accuracy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.jobs.modelling import text_positivity_audit
from forecourt.operators.sampling import assign_fold, assign_train_test
from forecourt.plans import descriptions, market, premium
from forecourt.plans.cleaning import approx_mileage_impute
from forecourt.plans.descriptions import STOP_LISTS, TextModels
from forecourt.plans.details import extraction_spot_check
from forecourt.plans.matching import approx_catalog_match
from forecourt.plans.positivity import select_study_population
from forecourt.sources.lake import read_table
from tests.brute_force import parse_detail, get_first_per_ad, similarity
from tests.made_up import stored_ad
from tests.support import assert_same_rows, read_input, collect_rows, write_inputs

parametrize_datasets = pytest.mark.parametrize("tables", ["awkward", "medium"])


def auc(labels: pd.Series, scores: pd.Series) -> float:
    score_diffs = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


def is_near_quantile(estimate: float, values: pd.Series, p: float) -> bool:
    ordered, last = np.sort(values), len(values) - 1
    return (
        ordered[math.floor((p - 0.01) * last)]
        <= estimate
        <= ordered[math.ceil((p + 0.01) * last)]
    )


@parametrize_datasets
def test_approx_price_quartiles_within_error_bounds(spark, folders, tables):
    groups = pd.DataFrame(read_input(folders[tables], "warehouse_ads")).groupby(
        ["marca", "region"]
    )
    rows = market.approx_price_quartiles(spark, folders[tables]).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        prices = groups.get_group((row.marca, row.region)).precio_clp
        assert (row.n, row.minimum, row.maximum) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        assert all(
            is_near_quantile(row[name], prices, p)
            for name, p in market.QUARTILES.items()
        )


@parametrize_datasets
def test_approx_cardinalities_within_error_bounds(spark, folders, sql_answers, tables):
    exact = {
        row["column_name"]: row
        for row in sql_answers(folders[tables]).rows("warehouse_profile")
    }
    for name, n_null, n_distinct in market.approx_column_cardinality(
        spark, folders[tables]
    ).collect():
        expected = exact.pop(name)
        assert n_null == expected["n_null"] and (n_distinct == 0) == (
            expected["n_distinct"] == 0
        )
        assert n_distinct == pytest.approx(expected["n_distinct"], rel=0.05, abs=2)
    assert not exact


@parametrize_datasets
def test_approx_mileage_imputation_within_error_bounds(
    spark, folders, sql_answers, tables
):
    def to_sorted_pandas(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(rows).sort_values(
            ["line_no", "detail_line_no"], ignore_index=True
        )

    parsed, exact = (
        to_sorted_pandas(sql_answers(folders[tables]).rows(n))
        for n in ("parsed_records", "impute_mileage")
    )
    actual = to_sorted_pandas(
        collect_rows(approx_mileage_impute(spark, folders[tables]))
    )
    pd.testing.assert_frame_equal(
        actual.drop(columns="kilometraje"), exact.drop(columns="kilometraje")
    )
    km = actual.kilometraje
    source = actual.filled_from
    assert km[source == "own"].equals(parsed.kilometraje[source == "own"])
    for row in parsed[source == "group"].itertuples():
        group_rows = parsed[(parsed.marca == row.marca) & (parsed.anio == row.anio)]
        assert is_near_quantile(km[row.Index], group_rows.kilometraje.dropna(), 0.5)
    (overall_median,) = km[source == "overall"].unique()
    assert is_near_quantile(overall_median, km[source != "overall"], 0.5)


@parametrize_datasets
def test_approx_catalog_match_has_exact_scores_and_high_recall(
    spark, folders, sql_answers, tables
):
    exact = pd.DataFrame(
        sql_answers(folders[tables]).rows("fuzzy_catalog_match")
    ).groupby("llave_aviso")
    rows = approx_catalog_match(spark, folders[tables]).collect()
    best_scores = exact.score_match.max().fillna(0)
    assert sorted((row.llave_aviso, row.n_ads) for row in rows) == sorted(
        exact.size().items()
    )
    for key, _, match, score in rows:
        assert score == (match and similarity(key, match)) and (
            score is None or score >= 82
        )
    missed = [
        best_scores[key] for key, _, _, score in rows if (score or 0) < best_scores[key]
    ]
    assert 100 not in missed and len(missed) <= math.ceil(
        0.05 * best_scores.between(82, 99.999).sum()
    )


def test_spot_check_sample_is_unbiased_and_deterministic(
    spark, folders, crawler, tmp_path, reported
):
    crawl = crawler(folders["medium"])
    fetches = get_first_per_ad(crawl.ad_pages)
    population = sorted(crawl.listed & fetches.keys())
    sample = collect_rows(extraction_spot_check(spark, folders["medium"]))
    ids = sorted(row["id"] for row in sample)
    assert (
        len(set(ids)) == 30
        and 0.25 < np.mean([*map(population.index, ids)]) / len(population) < 0.75
    )
    details = [
        parse_detail(fetches[ad_id]) | {"place": rank}
        for rank, ad_id in enumerate(ids, 1)
    ]
    assert_same_rows(
        sample,
        [
            d | {"descripcion": d["descripcion"] and d["descripcion"][:80]}
            for d in details
        ],
    )
    assert reported("spot_check")[0]["nulls"]["error"] == sum(
        d["error"] is None for d in details
    )

    reordered_dir = write_inputs(
        tmp_path, listing_raw=crawl.listings[::-1], ad_pages=crawl.ad_pages[::-1] * 2
    )
    assert_same_rows(extraction_spot_check(spark, reordered_dir), sample)


def test_holdout_is_about_20_percent_of_each_subgroup(spark, folders):
    split = descriptions.holdout_split(spark, folders["medium"]).toPandas()
    is_low_id = split.id <= split.id.median()
    for subgroup in (
        split,
        split[is_low_id],
        split[~is_low_id],
        split[split.label == 0],
        split[split.label == 1],
    ):
        assert abs(
            (subgroup.subset == "test").sum() - 0.2 * len(subgroup)
        ) <= 2 * math.sqrt(len(subgroup))


@pytest.fixture(scope="module")
def text_models(spark, folders) -> TextModels:
    return TextModels.read(spark, folders["medium"])


@pytest.fixture(scope="module")
def large_text_models(spark, folders) -> TextModels:
    models = TextModels.read(spark, folders["large"])
    assert models.documents.where("subset = 'train'").count() > 20_000
    return models


@pytest.mark.parametrize("stop_list", STOP_LISTS)
@pytest.mark.parametrize("tables", ["medium", "large"])
def test_text_random_forest_is_comparable_to_linear_baseline(
    request, folders, sql_answers, tables, stop_list
):
    text_models = request.getfixturevalue(
        "large_" * (tables == "large") + "text_models"
    )
    forest = text_models.forests[stop_list].model
    assert (len(forest.trees), forest.getSeed()) == (100, 42)
    ads = (
        text_models.documents.select("id", "label", "subset").toPandas().set_index("id")
    )
    weights = pd.DataFrame(sql_answers(folders[tables]).rows("description_tfidf"))
    weights = weights[weights.stop_list == stop_list].pivot(
        index="id", columns="term", values="weight"
    )
    weights = weights.reindex(ads.index).fillna(0)
    is_train = ads.subset == "train"
    is_dealer = ads.label == 1

    baseline = weights @ (
        weights[is_train & is_dealer].mean() - weights[is_train & ~is_dealer].mean()
    )
    holdout_df = text_models.test_scores().where(F.col("stop_list") == stop_list)
    scores = holdout_df.toPandas()
    assert (
        set(scores.id) == set(ads.index[~is_train]) and scores.score.between(0, 1).all()
    )
    assert (
        auc(scores.label, scores.score)
        >= auc(ads.label[~is_train], baseline[~is_train]) - 0.05
    )
    verdict = (
        text_models.verdicts(holdout_df).where(F.col("stop_list") == stop_list).first()
    )
    assert verdict[1:5] == (
        len(ads),
        is_dealer.sum(),
        len(scores),
        pytest.approx(auc(scores.label, scores.score)),
    )
    assert verdict.verdict == (
        "alert"
        if verdict.auc > 0.9
        else "overlap" if verdict.auc < 0.85 else "undecided"
    )

    doc_freq_diff = (
        (weights[is_dealer] > 0).mean() - (weights[~is_dealer] > 0).mean()
    ).abs()
    terms = {
        row.term
        for row in text_models.telltale_terms().collect()
        if row.stop_list == stop_list
    }
    assert (
        len(terms) == 20
        and terms <= set(weights)
        and len(terms & set(doc_freq_diff.nlargest(10).index)) >= 6
    )


def test_score_distributions_match_numpy(text_models):
    scores_df = text_models.test_scores()
    bins = (
        descriptions.compute_score_distributions(scores_df)
        .toPandas()
        .sort_values("bin_no")
    )
    for group, rows in scores_df.toPandas().groupby(["stop_list", "label"]):
        actual = bins.groupby(["stop_list", "label"]).get_group(group)
        values = rows.score.to_numpy()
        density, edges = np.histogram(values, 30, density=True)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        distances = np.subtract.outer((edges[:-1] + edges[1:]) / 2, values) / bandwidth
        kde = (
            np.exp(-(distances**2) / 2).mean(axis=1)
            / bandwidth
            / math.sqrt(2 * math.pi)
        )
        expected = np.array([edges[:-1], edges[1:], density, kde]).T
        assert actual[
            ["bin_low", "bin_high", "density", "smooth_density"]
        ].to_numpy() == pytest.approx(expected)
        assert actual.n.sum() == len(values)


def test_text_scores_ignore_test_labels_and_row_order(spark, folders, text_models):
    masked_seller = F.when(assign_train_test("id") == "train", F.col("tipo_vendedor"))
    ads_df = read_table(spark, folders["medium"], "warehouse_ads").withColumn(
        "tipo_vendedor", masked_seller
    )
    retrained = TextModels.train(
        ads_df.repartition(5, "precio_clp"),
        read_table(spark, folders["medium"], "stop_words"),
    )
    assert_same_rows(
        retrained.test_scores().drop("label"), text_models.test_scores().drop("label")
    )


def test_text_models_handle_single_class_and_missing_descriptions(
    spark, tmp_path, reported
):
    data_dir = write_inputs(
        tmp_path,
        warehouse_ads=[stored_ad(i, tipo_vendedor="profesional") for i in range(40)],
    )
    scores = descriptions.dealer_text_scores(spark, data_dir).collect()
    assert len(scores) == 80 and {(row.subset, row.score) for row in scores} == {
        ("test", 1),
        ("train", None),
    }
    assert descriptions.dealer_term_importance(spark, data_dir).collect() == [
        ("base", 1, "sin_descripcion", 0)
    ]
    assert {
        row.smooth_density
        for row in descriptions.propensity_overlap(spark, data_dir).collect()
    } == {None}
    assert (
        text_positivity_audit(spark, data_dir).select("auc", "verdict").collect()
        == [(None, "undecided")] * 2
    )
    assert [list(metrics["terms"]) for metrics in reported("text_audit")] == [
        ["sin_descripcion"],
        [],
    ]


@parametrize_datasets
def test_adjusted_premium_matches_dense_least_squares(spark, folders, tables):
    ads = select_study_population(
        read_table(spark, folders[tables], "warehouse_ads")
    ).toPandas()
    factors = ads[["anio", "combustible", "transmision", "region"]].assign(
        model=[*zip(ads.marca, ads.modelo)]
    )
    design_matrix = np.c_[
        ads.es_automotora, ads.kilometraje / 1e5, pd.get_dummies(factors.map(repr))
    ]
    coefficient = np.linalg.lstsq(design_matrix, ads.log_precio)[0][0]
    expected = (
        len(ads),
        ads.es_automotora.sum(),
        coefficient,
        100 * math.expm1(coefficient),
    )
    assert tuple(
        premium.adjusted_dealer_premium(spark, folders[tables]).first()
    ) == pytest.approx(expected, rel=1e-8)


@pytest.fixture(scope="module")
def cross_fitted(spark, folders) -> pd.DataFrame:
    return (
        premium.cross_fitted_price_models(spark, folders["medium"])
        .toPandas()
        .set_index("id")
        .sort_index()
    )


def test_cross_fitted_models_beat_model_year_baseline(folders, cross_fitted):
    years = (
        pd.DataFrame(read_input(folders["medium"], "warehouse_ads"))
        .set_index("id")
        .anio
    )
    log_price = cross_fitted.log_precio
    is_dealer = cross_fitted.es_automotora
    year = years[years >= 2005].sort_index()
    assert (
        year.index.equals(cross_fitted.index)
        and cross_fitted.fold.value_counts(normalize=True).min() > 0.45
    )
    year_baseline = log_price.groupby(year).transform("mean")
    assert ((log_price - cross_fitted.expected_log_precio) ** 2).mean() < (
        (log_price - year_baseline) ** 2
    ).mean()
    assert cross_fitted.propensity.between(0, 1).all()
    assert abs(cross_fitted.propensity.mean() - is_dealer.mean()) < 0.03
    assert auc(is_dealer, cross_fitted.propensity) >= auc(is_dealer, year) - 0.07


def test_out_of_fold_predictions_have_no_target_leakage(spark, folders, cross_fitted):
    ads_df = select_study_population(
        read_table(spark, folders["medium"], "warehouse_ads")
    ).repartition(3, "anio")
    perturbed_targets = {
        "log_precio": 30 - F.col("log_precio"),
        "es_automotora": 1 - F.col("es_automotora"),
    }
    is_first_fold = assign_fold("id", premium.NUM_FOLDS) == 0
    ads_df = ads_df.withColumns(
        {
            name: F.when(is_first_fold, value).otherwise(F.col(name))
            for name, value in perturbed_targets.items()
        }
    )
    refitted = (
        premium.cross_fit(ads_df)
        .where("fold = 0")
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    prediction_cols = ["expected_log_precio", "propensity"]
    assert refitted[prediction_cols].equals(
        cross_fitted[cross_fitted.fold == 0][prediction_cols]
    )


def test_debiased_premium_matches_residual_regression(
    spark, folders, sql_answers, cross_fitted
):
    matched_ids = [
        row["id"]
        for row in sql_answers(folders["medium"]).rows("alias_rescue_match")
        if row["score_match"]
    ]
    actual = {
        row.population: row
        for row in premium.debiased_dealer_premium(spark, folders["medium"]).collect()
    }
    for population, ads in {
        "all": cross_fitted,
        "matched": cross_fitted.loc[matched_ids],
    }.items():
        u = ads.log_precio - ads.expected_log_precio
        v = ads.es_automotora - ads.propensity
        theta = (u @ v) / (v @ v)
        std_error = np.linalg.norm(v * (u - theta * v)) / (v @ v)
        expected = (
            len(ads),
            theta,
            std_error,
            theta - 1.96 * std_error,
            theta + 1.96 * std_error,
            100 * math.expm1(theta),
        )
        assert actual[population][1:] == pytest.approx(expected, rel=1e-9)
    adjusted = premium.adjusted_dealer_premium(spark, folders["medium"]).first()
    assert abs(actual["all"].theta - adjusted.coefficient) < 0.05


@pytest.mark.parametrize("n_ads", [0, 1])
def test_premium_is_null_with_too_few_ads(spark, tmp_path, n_ads):
    data_dir = write_inputs(tmp_path, warehouse_ads=map(stored_ad, range(n_ads)))
    assert premium.adjusted_dealer_premium(spark, data_dir).collect() == [
        (n_ads, 0, None, None)
    ]
    rows = sorted(premium.debiased_dealer_premium(spark, data_dir).collect())
    assert rows == [("all", n_ads, *[None] * 5), ("matched", 0, *[None] * 5)]
