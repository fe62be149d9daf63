"""Deterministic hash-based sampling and splits, independent of retries, row order and file layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42


def uniform_hash(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash each key to a uniform value in [0, 1). Different salts give independent values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), key), 11)
    return bits / float(1 << 53)


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement. ``key`` must be unique."""
    return df.orderBy(uniform_hash(key, "sample", seed), key).limit(size)


def assign_train_test(key: str, test_fraction: float = 0.2, seed: int = SEED) -> Column:
    """Assign each key to ``test`` with probability ``test_fraction``, otherwise to ``train``."""
    return F.when(uniform_hash(key, "holdout", seed) < test_fraction, "test").otherwise(
        "train"
    )


def assign_fold(key: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign each key uniformly to a fold from 0 to ``n_folds - 1``."""
    return F.floor(uniform_hash(key, "fold", seed) * n_folds).cast("int")
