"""Tests for table storage and CSV import and export."""

import csv
import re
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.jobs.imports import land_csv
from forecourt.operators.checks import DataCheckError, require_same_row_count
from forecourt.operators.clustered import ClusteredTable
from forecourt.operators.keyed import keep_last
from forecourt.sources import schemas, tables
from forecourt.sources.csv_files import CsvTable
from forecourt.sources.tables import KeyedTable, Table

NOTES_SCHEMA = schemas.schema(id=schemas.BIGINT, note=schemas.TEXT)


def ids(table: Table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


@pytest.mark.parametrize("kind", [Table, CsvTable])
def test_missing_table_reads_as_empty(spark, tmp_path, kind):
    df = kind(spark, str(tmp_path / "absent"), NOTES_SCHEMA).read()
    assert df.collect() == [] and df.dtypes == [("id", "bigint"), ("note", "string")]


def test_table_initializes_from_origin_without_modifying_it(spark, tmp_path):
    origin = str(tmp_path / "origin")
    spark.range(2).write.parquet(origin)
    table = Table(spark, str(tmp_path / "table"), NOTES_SCHEMA, origin)
    table.append(spark.range(2, 3))
    assert ids(table) == [0, 1, 2] and table.superseded() == []
    table.replace(table.read().filter("id > 0"), "trimmed")
    assert ids(table) == [1, 2] and table.last_label() == "trimmed"
    assert [Path(path).exists() for path in table.superseded()] == [True]
    assert spark.read.parquet(origin).count() == 2


def test_failed_write_or_check_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(
            spark.range(9).withColumn(
                "note", F.when(F.col("id") == 8, F.raise_error("disk full"))
            )
        )
    with pytest.raises(DataCheckError):
        table.replace(
            spark.range(5),
            check=lambda stats: require_same_row_count("copying", 2, stats["rows"]),
        )
    assert ids(table) == [0, 1]
    table.replace(spark.range(3))
    assert ids(table) == [0, 1, 2]


def test_upserts_are_compacted_once_they_exceed_snapshot_size(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        NOTES_SCHEMA,
        key=["id"],
        combine=lambda df: keep_last(df, ["id"], ["note"]),
    )
    table.replace(spark.createDataFrame([(1, "m"), (2, "m"), (3, "m")], NOTES_SCHEMA))
    batch_df = spark.createDataFrame(
        [(1, "a"), (2, "x"), (2, "z"), (4, None)], NOTES_SCHEMA
    )
    for expected_commits in (2, 1):
        assert table.upsert(batch_df) == 3
        assert sorted(table.read().collect()) == [
            (1, "m"),
            (2, "z"),
            (3, "m"),
            (4, None),
        ]
        assert len(table.commits()) == expected_commits


def count_shuffles(df, capsys) -> int:
    df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    return len(re.findall(r"- Exchange ", final_plan))


def test_large_batch_lookup_does_not_shuffle_clustered_table(
    spark, as_if_large, capsys
):
    history = ClusteredTable(
        spark.range(900).selectExpr("string(id) AS note", "id"), "id"
    )
    matched_df = history.matching(spark.range(0, 1000, 3))
    assert sorted(matched_df.collect()) == sorted((str(n), n) for n in range(0, 900, 3))
    assert count_shuffles(matched_df, capsys) <= 1
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_merge_on_read_shuffles_stored_rows_once(spark, tmp_path, as_if_large, capsys):
    table = KeyedTable(
        spark,
        str(tmp_path),
        NOTES_SCHEMA,
        key=["id"],
        combine=lambda df: keep_last(df, ["id"], ["note"]),
    )
    table.replace(
        spark.createDataFrame(
            [(1, "a"), (2, "b"), (None, "c"), (None, "d")], NOTES_SCHEMA
        )
    )
    table.upsert(spark.createDataFrame([(2, "x"), (3, "y"), (None, "z")], NOTES_SCHEMA))
    df = table.read()
    notes = sorted((row.note, row.id) for row in df.collect())
    assert notes == [
        ("a", 1),
        ("c", None),
        ("d", None),
        ("x", 2),
        ("y", 3),
        ("z", None),
    ]
    # Allow one shuffle each for the stored rows, the changed keys and the rows to merge.
    assert count_shuffles(df, capsys) <= 3


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_ADDITIONS", 3)
    table = Table(spark, str(tmp_path), NOTES_SCHEMA)
    table.replace(spark.range(100))
    for start, end in [(100, 120), (120, 121), (121, 122), (122, 123)]:
        table.append(spark.range(start, end), f"up to {end}")
    assert [commit.rows for commit in table.commits()] == [123]
    assert ids(table) == list(range(123)) and table.last_label() == "up to 123"
    assert len(table.superseded()) == 5


@pytest.mark.parametrize("has_origin", [False, True])
def test_repeated_upserts_keep_stored_row_count_bounded(spark, tmp_path, has_origin):
    keys_df = spark.range(0, 100, 1, 1)
    origin = str(tmp_path / "origin")
    if has_origin:
        keys_df.write.parquet(origin)
    keep_latest = partial(keep_last, keys=["id"], order=["note"])
    table = KeyedTable(
        spark,
        str(tmp_path / "table"),
        NOTES_SCHEMA,
        origin,
        key=["id"],
        combine=keep_latest,
    )
    for batch_id in range(40):
        table.upsert(keys_df.withColumn("note", F.lit(f"{batch_id:02d}")))
        assert table.stored_rows() <= 200
    assert sorted(table.read().collect()) == [(key, "39") for key in range(100)]


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    notes = [
        "a\r\nb",
        "a\rb",
        "\n",
        " x\t",
        '"',
        '""',
        'a",\n"b',
        "a\\",
        '\\"',
        "#",
        "ñ🚗",
        "id,note",
        " NA",
    ]
    rows = list(enumerate([*notes, "x" * 50_000]))
    table = CsvTable(spark, str(tmp_path), NOTES_SCHEMA)
    table.replace(
        spark.createDataFrame([*rows, (-1, "NA"), (-2, ""), (-3, None)], NOTES_SCHEMA)
    )
    assert sorted(table.read().collect()) == [(-3, None), (-2, None), (-1, None), *rows]

    notes_by_id = {}
    for file in tmp_path.glob("*/*.csv"):
        assert file.read_bytes().startswith(b"\xef\xbb\xbfid,note\n")
        with file.open(encoding="utf-8-sig", newline="") as lines:
            notes_by_id |= {
                int(row["id"]): row["note"] for row in csv.DictReader(lines)
            }
    assert notes_by_id == dict(rows) | {-1: "NA", -2: "", -3: ""}


@pytest.mark.parametrize("row_end", ["\n", "\r\n"])
def test_external_csv_columns_are_matched_by_header(spark, tmp_path, row_end):
    lines = [
        "titulo,id,año,destacado",
        '"Dos\nlíneas, ""raras""",7.0,2018,True',
        "N/A,7,,",
    ]
    source = tmp_path / "listings.csv"
    source.write_bytes(row_end.join([*lines, ""]).encode("utf-8-sig"))
    imported_df = land_csv(
        spark, str(tmp_path), table="listing_raw", source=str(source)
    )
    assert imported_df.schema == schemas.LISTING_HISTORY
    result_df = imported_df.orderBy("line_no").select(
        "id", "titulo", "anio", "destacado", "url"
    )
    assert result_df.collect() == [
        (7, 'Dos\nlíneas, "raras"', "2018", True, None),
        (7, None, None, None, None),
    ]


def test_spreadsheet_headers_map_to_schema_columns(spark, tmp_path):
    source = tmp_path / "catalog.csv"
    source.write_text(
        "Código oficial,Año,Potencia (HP),Tracción,Notas\nA1,2018,9d,4x4,x\n", "utf-8"
    )
    imported_df = land_csv(
        spark, str(tmp_path), table="spec_catalog", source=str(source)
    )
    assert imported_df.select("codigo", "anio", "potencia_hp", "traccion").first() == (
        "A1",
        2018,
        None,
        "4x4",
    )
