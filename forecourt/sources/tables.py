"""Versioned tables with atomic commits, so a failed job never exposes a partial write.

Each write goes to a new version directory and is committed once its marker file exists. The latest
marker lists the versions that make up the table: a snapshot and subsequent appends. Nothing is
overwritten or deleted, so a job may read the table it is replacing.
"""

import dataclasses
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from forecourt.operators.columns import conform_to_schema
from forecourt.operators.frequencies import all_not_null
from forecourt.scratch import observe
from forecourt.sources import schemas
from forecourt.sources.folders import Folder

COMMIT_MARKER = "_COMMITTED"
MAX_ADDITIONS = 64
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Commit:
    """Metadata for a committed write."""

    version: str
    snapshot: bool
    rows: int
    label: str | None


@dataclass
class Table:
    """A Parquet table with a declared schema.

    Until the first snapshot, its base is the data at ``origin``, which is read in place and never
    modified. Without an origin, the table starts empty.
    """

    spark: SparkSession
    path: str
    schema: StructType
    origin: str | None = None

    def with_columns(self, **columns: DataType) -> "Table":
        """Return this table with extra columns, which are null in rows written without them."""
        return dataclasses.replace(self, schema=schemas.schema(self.schema, **columns))

    def commits(self) -> list[Commit]:
        """Return the commits that make up the current table, oldest first."""
        folder = Folder(self.spark, self.path)
        for version in reversed(self._versions()):
            if marker := folder.read_text(f"{version}/{COMMIT_MARKER}"):
                return [Commit(**entry) for entry in json.loads(marker)]
        return []

    def is_written(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.commits())

    def last_label(self) -> str | None:
        """Return the latest commit's label, which tells a restarted job where to resume."""
        commits = self.commits()
        return commits[-1].label if commits else None

    def superseded(self) -> list[str]:
        """Return the paths of older versions that are no longer read and can be expired."""
        active = [commit.version for commit in self.commits()]
        older = [
            version for version in self._versions() if active and version < active[-1]
        ]
        return [f"{self.path}/{version}" for version in older if version not in active]

    def snapshot_schema(self) -> StructType:
        """Return the snapshot's stored schema, or the declared schema if there is no snapshot."""
        paths = self._paths([commit for commit in self.commits() if commit.snapshot])
        return self.spark.read.parquet(*paths).schema if paths else self.schema

    def stored_rows(self) -> int:
        """Return the number of rows that a read would scan."""
        base_paths, _ = self._parts()
        origin_count = (
            self._load(base_paths).count() if base_paths == [self.origin] else 0
        )
        return origin_count + sum(commit.rows for commit in self.commits())

    def stored_bytes(self) -> int:
        """Return the total size of the files that a read would scan."""
        base_paths, append_paths = self._parts()
        return sum(
            Folder(self.spark, path).size() for path in base_paths + append_paths
        )

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        base_paths, append_paths = self._parts()
        return self._load(base_paths + append_paths)

    def read_origin(self) -> DataFrame:
        """Read the table's initial data from ``origin``."""
        return self._load(self._origin_paths())

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        check: Callable[[dict], None] | None = None,
        **measures: Column,
    ) -> dict:
        """Replace the table with ``df`` and return the write metrics: ``rows`` and ``measures``.

        ``check`` receives the metrics before the commit and can raise to abort it.
        """
        return self._commit(df, None, label, check, measures)

    def append(
        self, df: DataFrame, label: str | None = None, **measures: Column
    ) -> dict:
        """Append ``df`` and return write metrics as in :meth:`replace`.

        The table is compacted once it has too many appends or they hold more rows than its base.
        """
        if not any(self._parts()):
            return self.replace(df, label, **measures)
        metrics = self._commit(df, self.commits(), label, measures=measures)
        append_row_counts = [
            commit.rows for commit in self.commits() if not commit.snapshot
        ]
        if (
            len(append_row_counts) > MAX_ADDITIONS
            or 2 * sum(append_row_counts) > self.stored_rows()
        ):
            self.replace(self.read(), label)
        return metrics

    def _commit(
        self,
        df: DataFrame,
        prior_commits: list[Commit] | None,
        label: str | None,
        check: Callable[[dict], None] | None = None,
        measures: dict[str, Column] | None = None,
    ) -> dict:
        """Commit ``df`` as an append to ``prior_commits``, or as a snapshot if that is None."""
        version = f"{int(max(self._versions(), default=0)) + 1:010d}"
        measures = {"rows": F.count("*"), **(measures or {})}
        observed_df, observation = observe(
            conform_to_schema(df, self.schema), **measures
        )
        self._save(observed_df, f"{self.path}/{version}")
        metrics = observation.get
        if check:
            check(metrics)
        active = [
            *(prior_commits or []),
            Commit(version, prior_commits is None, metrics["rows"], label),
        ]
        marker = json.dumps([dataclasses.asdict(commit) for commit in active])
        Folder(self.spark, self.path).publish_text(f"{version}/{COMMIT_MARKER}", marker)
        return metrics

    def _versions(self) -> list[str]:
        return [
            name for name in Folder(self.spark, self.path).names() if name.isdigit()
        ]

    def _paths(self, commits: list[Commit]) -> list[str]:
        return [f"{self.path}/{commit.version}" for commit in commits]

    def _parts(self) -> tuple[list[str], list[str]]:
        """Return the base paths (snapshot or origin, if any) and the append paths."""
        commits = self.commits()
        snapshots = [commit for commit in commits if commit.snapshot]
        base_paths = self._paths(snapshots) or self._origin_paths()
        return base_paths, self._paths(
            [commit for commit in commits if not commit.snapshot]
        )

    def _origin_paths(self) -> list[str]:
        return (
            [self.origin]
            if self.origin and Folder(self.spark, self.origin).exists()
            else []
        )

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**self._write_options()).parquet(path)

    def _write_options(self) -> dict[str, str]:
        return {}

    def _load(self, paths: list[str]) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self._empty()
        )

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame(
            to_arrow_schema(self.schema).empty_table(), self.schema
        )


class StagingTable(Table):
    """A table that is replaced on every run and read only a few times in between."""

    def _write_options(self) -> dict[str, str]:
        return NO_DICTIONARY_OPTIONS


def write_staging_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet without dictionary encoding, which costs more than it saves on a few reads."""
    df.write.options(**NO_DICTIONARY_OPTIONS).parquet(path)


@dataclass(kw_only=True)
class KeyedTable(Table):
    """A merge-on-read table with one row per key, where upsert cost scales with batch size.

    ``combine`` reduces rows to one per key and must be insensitive to row order and duplicates,
    which makes upserts idempotent. Batches are appended and merged with the stored rows on read,
    until compaction drops superseded rows. The stored row count is thus at most twice the key count.
    """

    key: list[str]
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current version, merging only the keys that appear in appended batches."""
        base_paths, append_paths = self._parts()
        if not append_paths:
            return self._load(base_paths)
        base = self._load(base_paths)
        updates = self._load(append_paths)
        # Spark would filter null keys for the semi join only. Applying the same filter to both
        # joins lets them reuse one shuffle.
        has_key = all_not_null(self.key)
        keyed_base = base.where(has_key)
        updated_keys = updates.where(has_key).select(*self.key)
        to_merge = keyed_base.join(updated_keys, self.key, "left_semi").unionByName(
            updates
        )
        unchanged = keyed_base.join(updated_keys, self.key, "left_anti")
        unchanged = unchanged.unionByName(base.where(~has_key))
        return unchanged.unionByName(self.combine(to_merge)).select(*self.schema.names)

    def upsert(self, batch: DataFrame) -> int:
        """Upsert a batch and return its number of distinct keys."""
        return self.append(self.combine(conform_to_schema(batch, self.schema)))["rows"]
