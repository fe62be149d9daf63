"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.definitions import SqlDefinitions
from forecourt.sources.schemas import INPUT_SCHEMAS


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with an input table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name])),
        path,
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are empty."""
    for name in INPUT_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_input(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_column_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dict mapping `key_col` to `value_col`, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def select_columns(rows: Iterable[Mapping], *columns: str) -> list[dict]:
    return [{name: row.get(name) for name in columns} for row in rows]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else data, key=_sort_key
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"
    assert len(actual) == len(expected)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b and isinstance(a, bool) == isinstance(b, bool)


def _sort_key(row: Mapping) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_floats = [repr(value) for value in values if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.7g}") for value in values if isinstance(value, float)
    ]


class SqlAnswers:
    """Run the SQL definitions in DuckDB on one data directory, materializing each step once."""

    def __init__(self, data_dir: str, definitions: SqlDefinitions | None = None):
        self.definitions = definitions or SqlDefinitions()
        self.connection = duckdb.connect()
        self._built = set()
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            self.connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    def rows(self, name: str) -> list[dict]:
        for step, query in self.definitions.steps(name).items():
            if step not in self._built:
                self.connection.execute(f"CREATE TABLE {step} AS {query}")
                self._built.add(step)
        cursor = self.connection.execute(f"SELECT * FROM {name}")
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]
