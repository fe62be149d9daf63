"""Read and write spreadsheet-compatible CSV with a header, byte-order mark and quoted line breaks.

Multiline CSV files are not splittable, so each is read by a single task. CSV is therefore
only an exchange format; the jobs themselves work on Parquet.
"""

import re
import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.columns import (
    nullify_missing_markers,
    coerce_numbers,
    conform_to_schema,
)
from forecourt.sources.tables import Table

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class CsvTable(Table):
    """A table stored as CSV files. Missing-value markers are read as null."""

    def _save(self, df: DataFrame, path: str) -> None:
        # Spark writes the header to every part file, so each file starts with the BOM.
        with_bom = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
        with_bom.write.options(**_DIALECT, lineSep="\n", emptyValue="").csv(path)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._empty()
        reader = self.spark.read.schema(self.schema).options(**_DIALECT, lineSep="\n")
        return nullify_missing_markers(
            reader.csv(paths, multiLine=True, mode="FAILFAST")
        )


def read_external_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an external CSV into ``schema``, matching columns by header name.

    Missing columns and unparseable values are null. If the schema has a ``line_no`` and the files
    do not, each record gets a unique value that increases monotonically within its file.
    """
    df = spark.read.options(**_DIALECT, multiLine=True, enforceSchema=False).csv(path)
    df = nullify_missing_markers(df.toDF(*_normalize_headers(df.columns, schema.names)))
    df = coerce_numbers(df, schema)
    typed_columns = {
        f.name: F.col(f.name).try_cast(f.dataType)
        for f in schema
        if f.name in df.columns
    }
    typed_columns.setdefault("line_no", F.monotonically_increasing_id() + 1)
    return conform_to_schema(df.withColumns(typed_columns), schema)


def _normalize_headers(headers: list[str], expected_columns: list[str]) -> list[str]:
    """Normalize headers: ``Potencia (HP)`` becomes ``potencia_hp`` and ``Año`` becomes ``anio``.

    An expected column with no exact match uses the first header prefixed with its name.
    """

    def normalize_header(header: str) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", header.lower().replace("año", "anio")
        )
        return "_".join(
            re.findall("[a-z0-9]+", decomposed.encode("ascii", "ignore").decode())
        )

    names = [normalize_header(header) for header in headers]
    for name in expected_columns:
        prefix_matches = [
            n for n in names if n.startswith(f"{name}_") and n not in expected_columns
        ]
        if prefix_matches and name not in names:
            names[names.index(prefix_matches[0])] = name
    return names
