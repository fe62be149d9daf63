"""Parse CSV files stored as strings in a table, each with its own header.

Spark's CSV reader expects paths and a common header, so the contents are parsed with regexes.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.columns import nullify_missing_markers
from forecourt.sources.csv_files import BYTE_ORDER_MARK

# A row ends at the first unquoted line break, and a field at the first unquoted comma.
_ROW_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n))++'
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def parse_csv_records(
    files: DataFrame, header_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse each file's ``content`` into string columns, matched by any of their header aliases.

    Returns ``file_id``, a 1-based ``record_no``, ``fits`` (the record has no more fields than its
    header) and the requested columns. Missing columns, missing fields and missing-value markers
    are null; empty lines are skipped.
    """
    contents = files.select(
        "file_id",
        F.regexp_replace("content", rf"\A{BYTE_ORDER_MARK}", "").alias("content"),
    ).withColumn("header", _fields(F.regexp_extract("content", _ROW_PATTERN, 0)))
    positions = [
        F.array_max(F.array(*(F.array_position("header", alias) for alias in aliases)))
        for aliases in header_aliases.values()
    ]
    layouts = contents.withColumns(
        {"positions": F.array(*positions).cast("array<int>"), "width": F.size("header")}
    )
    rows = F.posexplode(F.regexp_extract_all("content", F.lit(_ROW_PATTERN), 0)).alias(
        "record_no", "row"
    )
    records = (
        layouts.select("file_id", "positions", "width", rows).filter(
            F.col("record_no") > 0
        )
        # Use a generator so that the fields are parsed once, not again for each downstream filter.
        .withColumn("fields", F.explode_outer(F.array(_fields(F.col("row")))))
    )
    columns = [
        F.get("fields", F.col("positions")[index] - 1).alias(name)
        for index, name in enumerate(header_aliases)
    ]
    fits_header = (F.size("fields") <= F.col("width")).alias("fits")
    return nullify_missing_markers(
        records.select(
            "file_id", F.col("record_no").cast("bigint"), fits_header, *columns
        )
    )


def _fields(row: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(row, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        unquote,
    )
