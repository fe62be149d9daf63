"""Test CSV imports against Python's csv module as a reference."""

import csv
import io
import math
import re
from collections.abc import Iterator
from decimal import Decimal
from operator import itemgetter

import pytest

from forecourt.functions.parsing import MISSING_MARKERS
from forecourt.jobs.imports import (
    CATALOG_HEADERS,
    IMPORTED_RECORD,
    import_catalog,
    import_csv,
)
from forecourt.sources import schemas
from forecourt.sources.lake import Lake
from tests.support import assert_same_rows, select_columns, read_input

# csv.reader treats a bare carriage return as a row terminator, so mask it while parsing.
BARE_CR_PLACEHOLDER = "\ue000"


def read_csv_records(data_dir: str, kind: str) -> Iterator[dict | None]:
    """Yield each record keyed by column name, or None if it has more fields than the header."""
    csv.field_size_limit(1 << 30)
    for file in sorted(read_input(data_dir, "csv_files"), key=itemgetter("file_id")):
        if file["kind"] != kind:
            continue
        text = (file["content"] or "").removeprefix("\N{BYTE ORDER MARK}")
        lines = io.StringIO(re.sub("\r(?!\n)", BARE_CR_PLACEHOLDER, text), newline="")
        rows = filter(None, csv.reader(lines))
        header = next(rows, [])
        for record_no, row in enumerate(rows, 1):
            cells = (
                None if c in MISSING_MARKERS else c.replace(BARE_CR_PLACEHOLDER, "\r")
                for c in row
            )
            record = dict(zip(header, cells)) | {
                "file_id": file["file_id"],
                "record_no": record_no,
            }
            yield record if len(row) <= len(header) else None


def number(text: str | None, dtype: str) -> float | int | None:
    text = (text or "").strip()
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if dtype == "double":
        return float(text) if math.isfinite(float(text)) else None
    value = Decimal(text)
    limit = 2 ** {"int": 31, "bigint": 63}[dtype]
    return int(value) if -limit <= value < limit and value == int(value) else None


@pytest.mark.parametrize("tables", ["awkward", "medium", "empty"])
def test_import_csv_matches_reference(spark, folders, tmp_path, reported, tables):
    expected, expected_metrics = [], []
    for kind, schema in (("detail", schemas.DETAIL), ("listing", schemas.LISTING)):
        records = list(read_csv_records(folders[tables], kind))
        valid_records = [
            r for r in records if r and re.fullmatch("[0-9]{1,18}", r.get("id") or "")
        ]
        for line_no, record in enumerate(valid_records, 1):
            record["anio"] = record.get("anio") or record.get("año")
            flag = str(record.get("destacado")).lower()
            record["destacado"] = {"true": True, "false": False}.get(flag)
            (row,) = select_columns([record], "file_id", "record_no", *schema.names)
            expected.append(
                row | {"kind": kind, "line_no": line_no, "id": int(row["id"])}
            )
        rejected = len(records) - len(valid_records)
        expected_metrics.append(
            {"history": kind, "imported": len(valid_records), "rejected": rejected}
        )
    for _ in range(2 if tables == "awkward" else 1):
        imported_df = import_csv(spark, folders[tables], str(tmp_path))
        assert_same_rows(imported_df, select_columns(expected, *IMPORTED_RECORD.names))
        assert (
            sorted(reported("history_imported")[-2:], key=itemgetter("history"))
            == expected_metrics
        )


@pytest.mark.parametrize("tables", ["awkward", "small", "empty"])
def test_import_catalog_matches_reference(spark, folders, tmp_path, reported, tables):
    records = list(read_csv_records(folders[tables], "catalog"))
    expected = select_columns(
        filter(None, records), "file_id", "record_no", *CATALOG_HEADERS.values()
    )
    for row in expected:
        for field in schemas.SPEC_CATALOG:
            text = row.pop(CATALOG_HEADERS[field.name])
            dtype = field.dataType.simpleString()
            row[field.name] = text if dtype == "string" else number(text, dtype)
    assert_same_rows(import_catalog(spark, folders[tables], str(tmp_path)), expected)
    (metrics,) = reported("catalog_imported")
    assert (metrics["imported"], metrics["rejected"]) == (
        len(expected),
        records.count(None),
    )
    assert metrics["nulls"]["puertas"] == sum(
        row["puertas"] is None for row in expected
    )
    stored_df = Lake.open(spark, folders[tables], str(tmp_path)).read("spec_catalog")
    assert stored_df.schema == schemas.SPEC_CATALOG and stored_df.count() == len(
        expected
    )
