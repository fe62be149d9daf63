"""Projections that operate on multiple columns at once."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from forecourt.functions.parsing import (
    MISSING_MARKERS,
    null_if_missing,
    null_if_nan,
    to_exact_integer,
    to_finite_number,
)

MEASURE, VALUE = "measure_name", "value"


def quoted(name: str) -> str:
    """Quote a column name so that any dots or backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        if source_types.get(field.name) == field.dataType:
            return quoted(field.name)
        source = (
            F.col(quoted(field.name)) if field.name in source_types else F.lit(None)
        )
        return source.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))


def mapped_schema(
    columns: Iterable[str], type_map: Mapping[str, DataType]
) -> StructType:
    """Build a schema from ``type_map``, defaulting to string for unmapped columns."""
    return StructType(
        [StructField(name, type_map.get(name, StringType())) for name in columns]
    )


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    return df.select(*(name for name in columns if name in df.columns))


def find_columns_containing(df: DataFrame, keywords: Iterable[str]) -> list[str]:
    """Return the columns whose lowercased name contains any of the keywords."""
    keywords = tuple(keywords)
    return [
        name
        for name in df.columns
        if any(keyword in name.lower() for keyword in keywords)
    ]


def nullify_missing_markers(
    df: DataFrame, markers: tuple[str, ...] = MISSING_MARKERS
) -> DataFrame:
    """Replace missing-value markers with null in every string column."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    literals = [F.lit(marker) for marker in markers]
    return df.withColumns(
        {name: null_if_missing(F.col(name), literals) for name in string_columns}
    )


def prevent_inlining(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add an optimizer barrier so that expensive columns are evaluated once across all filters.

    Spark inlines a column's expression into each predicate on it unless a generator separates them.
    """
    other_columns = (quoted(name) for name in df.columns if name not in columns)
    single_row = F.inline(F.array(F.struct(*map(quoted, columns))))
    return df.select(*other_columns, single_row).select(*map(quoted, df.columns))


def nullify_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: null_if_nan(F.col(name)) for name in float_columns})


def coerce_numbers(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the schema's numeric columns to their declared types; invalid values become null."""

    def coerce_column(field: StructField) -> Column:
        text = F.col(field.name).cast("string")
        is_integral = isinstance(field.dataType, IntegralType)
        return (
            to_exact_integer(text, field.dataType)
            if is_integral
            else to_finite_number(text)
        )

    numeric_fields = [
        f
        for f in schema
        if isinstance(f.dataType, NumericType) and f.name in df.columns
    ]
    return df.withColumns(
        {field.name: coerce_column(field) for field in numeric_fields}
    )


def add_suffix(df: DataFrame, suffix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Append ``suffix`` to every column name not in ``keep`` to avoid name collisions."""
    keep = set(keep)
    return df.withColumnsRenamed(
        {name: name + suffix for name in df.columns if name not in keep}
    )


def drop_suffixed(df: DataFrame, *suffixes: str) -> DataFrame:
    """Drop the columns whose name ends with any of the suffixes."""
    return df.drop(*(name for name in df.columns if name.endswith(suffixes)))


def coalesce_from_suffixed(df: DataFrame, suffix: str) -> DataFrame:
    """Fill each column's nulls from its suffixed counterpart, then drop the suffixed columns."""
    updates = {
        name: F.coalesce(name, name + suffix)
        for name in _find_paired_columns(df, suffix)
    }
    return drop_suffixed(df.withColumns(updates), suffix)


def overwrite_from_suffixed(df: DataFrame, suffix: str, where: Column) -> DataFrame:
    """Overwrite each column with its suffixed counterpart on rows matching ``where``.

    Nulls also overwrite existing values. The suffixed columns are dropped afterwards.
    """
    updates = {
        name: F.when(where, F.col(name + suffix)).otherwise(F.col(name))
        for name in _find_paired_columns(df, suffix)
    }
    return drop_suffixed(df.withColumns(updates), suffix)


def stack_measures(
    df: DataFrame,
    measures: Mapping[str, Column] | Iterable[str],
    keep: Iterable[str] = (),
) -> DataFrame:
    """Unpivot the measures into rows of ``measure_name`` and a double ``value``."""
    if not isinstance(measures, Mapping):
        measures = {name: F.col(name) for name in measures}
    keep = list(keep)
    wide_df = df.select(
        *keep, *(m.cast("double").alias(name) for name, m in measures.items())
    )
    return wide_df.unpivot(keep, list(measures), MEASURE, VALUE)


def _find_paired_columns(df: DataFrame, suffix: str) -> list[str]:
    return [name for name in df.columns if name + suffix in df.columns]
