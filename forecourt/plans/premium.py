"""Estimation of the price premium that dealers ask over private sellers for the same car.

Two estimators control for the observed confounders: least squares, and double machine learning
(Chernozhukov et al., 2018), which models the confounders' effects with random forests.
"""

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.columns import drop_suffixed
from forecourt.operators.forests import Forest
from forecourt.operators.least_squares import fit_treatment_coefficient
from forecourt.operators.lookup import LookupTable
from forecourt.operators.sampling import assign_fold
from forecourt.plans.market import VEHICLE_KEYS
from forecourt.plans.matching import Matching, has_match, with_vehicle_columns
from forecourt.plans.positivity import percent_change, select_study_population
from forecourt.scratch import checkpoint, checkpoint_with_metrics
from forecourt.session import run_concurrently, map_concurrently
from forecourt.sources.lake import read_table

NUMERIC_CONFOUNDERS = ["anio", "kilometraje"]
CATEGORICAL_FEATURES = {
    "model": ["marca", "modelo"],
    "brand": ["marca"],
    "fuel": ["combustible"],
    "gearbox": ["transmision"],
    "area": ["region"],
}
CONFOUNDERS = [*VEHICLE_KEYS, "kilometraje", "combustible", "transmision", "region"]

NUM_FOLDS = 2
MIN_ADS_PER_CATEGORY = 5
PRICE_FOREST_PARAMS = {
    "trees": 30,
    "maxDepth": 9,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.7",
}
PROPENSITY_FOREST_PARAMS = {"trees": 30, "maxDepth": 5, "minInstancesPerNode": 40}
FOREST_PARAMS_BY_TARGET = {
    "log_precio": PRICE_FOREST_PARAMS,
    "es_automotora": PROPENSITY_FOREST_PARAMS,
}
Z_95 = 1.96


def with_features(ads: DataFrame, training_ads: DataFrame) -> DataFrame:
    """Add the confounders as one feature vector per target, named ``<target>_features``.

    A tree cannot split on thousands of car models, so categorical features are target-encoded:
    each category gets its training ads' mean deviation from the target mean of their model year.
    Rare and unseen models fall back to their brand's encoding; other rare categories get zero.
    """
    # Decimal sums are exact, so the encodings do not depend on task completion order.
    decimal_targets = {
        target: F.col(target).cast("decimal(12, 6)")
        for target in FOREST_PARAMS_BY_TARGET
    }
    year_means = [
        F.avg(value).alias(f"year_{target}")
        for target, value in decimal_targets.items()
    ]
    category_keys = {
        name: F.concat(F.lit(name), F.to_json(F.struct(*columns)))
        for name, columns in CATEGORICAL_FEATURES.items()
    }
    mean_residuals = [
        F.avg(value - F.col(f"year_{target}")).cast("double").alias(target)
        for target, value in decimal_targets.items()
    ]
    encoding_lookup = LookupTable(
        LookupTable(training_ads.groupBy("anio").agg(*year_means), ["anio"])
        .attach(training_ads)
        .withColumn("category", F.explode(F.array(*category_keys.values())))
        .groupBy("category")
        .agg(F.struct(*mean_residuals).alias("level"), F.count("*").alias("n"))
        .filter(F.col("n") >= MIN_ADS_PER_CATEGORY)
        .drop("n"),
        ["category"],
    )
    encoded = ads
    for name, category_key in category_keys.items():
        encoded = encoding_lookup.attach(encoded.withColumn("category", category_key))
        encoded = encoded.withColumnRenamed("level", name)

    def assemble_features(target: str) -> Column:
        encodings = [
            F.coalesce(f"{name}.{target}", F.lit(0.0)) for name in CATEGORICAL_FEATURES
        ]
        vector = array_to_vector(F.array(*NUMERIC_CONFOUNDERS, *encodings))
        return vector.alias(f"{target}_features")

    encoded = encoded.withColumn("model", F.coalesce("model", "brand"))
    return encoded.select(
        *ads.columns, *map(assemble_features, FOREST_PARAMS_BY_TARGET)
    )


def cross_fit(ads: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add ``fold`` and the out-of-fold predictions ``expected_log_precio`` and ``propensity``."""
    spark = ads.sparkSession
    fold_col = assign_fold("id", num_folds).alias("fold")
    ads, means = checkpoint_with_metrics(
        ads.select("id", "log_precio", "es_automotora", fold_col, *CONFOUNDERS),
        expected_log_precio=F.avg("log_precio"),
        propensity=F.avg("es_automotora"),
    )

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = F.col("fold") == fold
        features = checkpoint(with_features(ads, ads.filter(~is_held_out)))

        def train_forest(target: str) -> Forest:
            params = FOREST_PARAMS_BY_TARGET[target] | {
                "featuresCol": f"{target}_features"
            }
            return Forest.train(features.filter(~is_held_out), "id", target, **params)

        price_model, propensity_model = map_concurrently(
            spark, train_forest, FOREST_PARAMS_BY_TARGET
        )
        price_predictions = price_model.predict(
            features.filter(is_held_out), "expected_log_precio"
        )
        return drop_suffixed(
            propensity_model.predict(price_predictions, "propensity"), "_features"
        )

    predictions = reduce(
        DataFrame.union, map_concurrently(spark, predict_fold, range(num_folds))
    )
    # Fall back to the global mean when all ads land in one fold, leaving no training data.
    return predictions.fillna({name: mean or 0.0 for name, mean in means.items()})


def estimate_debiased_effect(predictions: DataFrame, group_col: str) -> DataFrame:
    """Regress price residuals on treatment residuals per group, with a robust standard error."""
    u = F.col("log_precio") - F.col("expected_log_precio")
    v = F.col("es_automotora") - F.col("propensity")
    sum_v_squared = F.sum(v * v)
    theta = F.try_divide(F.sum(u * v), sum_v_squared)
    # The sum of (v * (u - theta * v)) ** 2, expanded to avoid a second pass over the data.
    sum_squared_scores = (
        F.sum((u * v) ** 2) - 2 * theta * F.sum(u * v**3) + theta**2 * F.sum(v**4)
    )
    std_error = F.try_divide(
        F.sqrt(F.greatest(sum_squared_scores, F.lit(0.0))), sum_v_squared
    )
    return predictions.groupBy(group_col).agg(
        F.count("*").alias("n_ads"),
        theta.alias("theta"),
        std_error.alias("std_error"),
        (theta - Z_95 * std_error).alias("ci_low"),
        (theta + Z_95 * std_error).alias("ci_high"),
        percent_change(theta).alias("premium_pct"),
    )


def adjusted_dealer_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the OLS premium, controlling for model, year, mileage, fuel, gearbox and region."""
    fit = fit_treatment_coefficient(
        select_study_population(read_table(spark, data_dir, "warehouse_ads")),
        outcome="log_precio",
        treatment="es_automotora",
        covariates=["kilometraje"],
        factors=[
            ["marca", "modelo"],
            ["anio"],
            ["combustible"],
            ["transmision"],
            ["region"],
        ],
    )
    coefficient = F.lit(fit.coefficient).cast("double")
    return spark.range(1).select(
        F.lit(fit.rows).cast("bigint").alias("n_ads"),
        F.rint(F.lit(fit.treatment_sum)).cast("bigint").alias("n_dealers"),
        coefficient.alias("coefficient"),
        percent_change(coefficient).alias("premium_pct"),
    )


def cross_fitted_price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ad's out-of-fold predictions of log price and dealer propensity."""
    ads = select_study_population(read_table(spark, data_dir, "warehouse_ads"))
    return cross_fit(ads).drop(*CONFOUNDERS)


def debiased_dealer_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the premium with double machine learning, for all ads and for catalog-matched ads."""
    matching = Matching.read(spark, data_dir)
    predictions, vehicles = run_concurrently(
        spark, lambda: cross_fit(matching.ads), lambda: matching.after_rescue
    )
    predictions = with_vehicle_columns(predictions, vehicles, ["llave_catalogo"])
    populations = F.lit(["all", "matched"])
    population_col = F.explode(
        F.when(has_match(), populations).otherwise(F.lit(["all"]))
    )
    predictions_by_population = predictions.withColumn("population", population_col)
    return (
        spark.range(1)
        .select(F.explode(populations).alias("population"))
        .join(
            estimate_debiased_effect(predictions_by_population, "population"),
            "population",
            "left",
        )
        .fillna(0, ["n_ads"])
    )
