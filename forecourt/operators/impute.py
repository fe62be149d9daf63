"""Hierarchical imputation of missing values using progressively coarser groups.

Fitting and applying are separate steps, so statistics can be fitted on a small weighted aggregate
and then applied to the full wide table in a single pass.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.frequencies import all_not_null
from forecourt.operators.lookup import LookupTable
from forecourt.operators.quantiles import Statistic


@dataclass(frozen=True)
class Imputer:
    """Replace a column's nulls with a group statistic, falling back to ``default``.

    If ``by`` is empty, the statistic covers the whole table. Rows with a null grouping key belong
    to no group; ``erase_ungrouped`` also treats their existing values as unreliable and sets them
    to null for a later imputer to fill.
    """

    column: str
    statistic: Statistic
    by: tuple[str, ...] = ()
    default: object = None
    erase_ungrouped: bool = False

    def fit(self, rows: DataFrame, weight: str | None, gaps_only: bool) -> "FittedFill":
        """Compute each group's fill value. With ``gaps_only``, keep only groups that have nulls."""
        fill_values = self.statistic(rows, self.column, self.by, weight)
        if self.by and gaps_only:
            groups_with_nulls = (
                rows.filter(F.isnull(self.column)).select(*self.by).distinct()
            )
            fill_values = fill_values.join(groups_with_nulls, list(self.by))
        return FittedFill(
            self,
            LookupTable(
                fill_values.withColumnRenamed(self.column, "_typical"), self.by
            ),
        )


@dataclass(frozen=True)
class FittedFill:
    """An imputer and its fitted per-group fill values."""

    fill: Imputer
    typical: LookupTable

    def apply(self, rows: DataFrame) -> DataFrame:
        """Impute nulls in the rows used for fitting, or in the rows they were aggregated from."""
        imputed = F.coalesce(self.fill.column, "_typical", F.lit(self.fill.default))
        if self.fill.erase_ungrouped:
            imputed = F.when(all_not_null(self.fill.by), imputed)
        return (
            self.typical.attach(rows)
            .withColumn(self.fill.column, imputed)
            .drop("_typical")
        )


def fit_fills(
    rows: DataFrame,
    fills: Iterable[Imputer],
    weight: str | None = None,
    gaps_only: bool = True,
) -> list[FittedFill]:
    """Fit the imputers in order, each on the output of the previous one.

    ``gaps_only`` adds a join per imputer but keeps the lookup tables small, which is worthwhile
    when they are joined to wide rows.
    """
    fitted_imputers: list[FittedFill] = []
    for imputer in fills:
        rows = fitted_imputers[-1].apply(rows) if fitted_imputers else rows
        fitted_imputers.append(imputer.fit(rows, weight, gaps_only))
    return fitted_imputers


def apply_imputers(rows: DataFrame, fitted_imputers: Iterable[FittedFill]) -> DataFrame:
    """Apply fitted imputers in order."""
    for imputer in fitted_imputers:
        rows = imputer.apply(rows)
    return rows


def impute(
    rows: DataFrame, fills: Iterable[Imputer], weight: str | None = None
) -> DataFrame:
    """Fit the imputers on ``rows`` and apply them to the same rows."""
    return apply_imputers(rows, fit_fills(rows, fills, weight))
