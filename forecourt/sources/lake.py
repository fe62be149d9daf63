"""Data lake layout and table access.

The data directory holds the landed inputs, each as ``<name>.parquet``. The lake directory holds
job outputs in the raw, interim and processed zones and the warehouse. The two may be the same
directory. Reports read the latest state of the history tables and the warehouse.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.operators.columns import conform_to_schema
from forecourt.operators.keyed import keep_last
from forecourt.scratch import new_scratch_path
from forecourt.sources import schemas
from forecourt.sources.csv_files import CsvTable
from forecourt.sources.tables import KeyedTable, Table, StagingTable

# Spark config keys that point reports to a lake or warehouse outside the data directory.
LAKE_DIR_CONF = "spark.forecourt.lakeDir"
WAREHOUSE_DIR_CONF = "spark.forecourt.warehouseDir"

# Below this many stored bytes per core, a scan has too few input splits to use all cores.
SMALL_INPUT_BYTES_PER_CORE = 4 << 20


@dataclass(frozen=True)
class Lake:
    """The stored tables of one deployment.

    With ``from_nothing``, the history tables and the warehouse start empty instead of being seeded
    from the data directory.
    With ``next_landing``, the page tables also include the pages in ``<name>_next``.
    """

    spark: SparkSession
    data_dir: str
    root: str
    warehouse_dir: str
    from_nothing: bool = False
    next_landing: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        lake_dir: str | None = None,
        warehouse_dir: str | None = None,
    ) -> "Lake":
        """Open the lake at ``lake_dir``, defaulting to a new lake in the scratch directory."""
        root = lake_dir or new_scratch_path(spark, "lake")
        return cls(spark, data_dir, root, warehouse_dir or f"{root}/warehouse/ads")

    @classmethod
    def for_reports(cls, spark: SparkSession, data_dir: str) -> "Lake":
        """Open the lake set in the session config, falling back to the data directory."""
        lake_dir = spark.conf.get(LAKE_DIR_CONF, None) or data_dir
        return cls.open(
            spark, data_dir, lake_dir, spark.conf.get(WAREHOUSE_DIR_CONF, None)
        )

    def read(self, name: str) -> DataFrame:
        """Read a table listed in ``schemas.INPUT_SCHEMAS``. Only the detail history may be missing."""
        schema = schemas.INPUT_SCHEMAS[name]
        table = self._holder(name)
        if name == "detail_raw" or table.is_written():
            return conform_to_schema(table.read(), schema)
        df = self.spark.read.schema(schema).parquet(self.input_path(name))
        if self.next_landing and f"{name}_next" in schemas.INPUT_SCHEMAS:
            # A redelivered fetch may differ from the original, which takes precedence.
            return df.union(self.read(f"{name}_next").join(df, "fetch_id", "left_anti"))
        return df

    def read_spread(self, name: str) -> DataFrame:
        """Like :meth:`read`, but repartition small tables across all cores for costly per-row work.

        Large tables already have enough input splits and are not shuffled.
        """
        df = self.read(name)
        n_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            self._holder(name).stored_bytes() < n_cores * SMALL_INPUT_BYTES_PER_CORE
        )
        return df.repartition(n_cores) if is_small else df

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run SQL with table placeholders like ``{warehouse_ads}`` and parameters like ``:year``."""
        tables = {
            name: self.read(name)
            for name in schemas.INPUT_SCHEMAS
            if f"{{{name}}}" in query
        }
        return self.spark.sql(query, parameters, **tables)

    def input_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str, schema: StructType, origin: str | None = None) -> Table:
        """Return the table at ``name`` under the lake root, optionally seeded from ``origin``."""
        return Table(self.spark, f"{self.root}/{name}", schema, origin)

    def keyed_table(
        self,
        name: str,
        schema: StructType,
        key: list[str],
        combine: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key=key, combine=combine
        )

    def csv_table(self, name: str, schema: StructType) -> CsvTable:
        return CsvTable(self.spark, f"{self.root}/{name}", schema)

    def publish_report(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table in the reports directory and return the stored rows."""
        table = self.table(f"reports/{name}", rows.schema)
        table.replace(rows)
        return table.read()

    @property
    def listings(self) -> Table:
        """The history of records extracted from search pages."""
        return self.table(
            "raw/listings", schemas.LISTING_HISTORY, self._start_of("listing_raw")
        )

    @property
    def details(self) -> Table:
        """The history of records extracted from ad detail pages."""
        return self.table(
            "raw/details", schemas.DETAIL_HISTORY, self._start_of("detail_raw")
        )

    @property
    def judged_fetches(self) -> Table:
        """Processed search fetches, which need reprocessing only if their run gets a new fetch."""
        return self.table("raw/judged_fetches", schemas.PROCESSED_FETCHES)

    @property
    def finds(self) -> Table:
        """Ads discovered by refresh runs; the source of new records for both history tables."""
        return self.table("raw/finds", schemas.DISCOVERED_ADS)

    @property
    def catalog(self) -> Table:
        """The latest imported vehicle catalog, falling back to the landed input."""
        return self._holder("spec_catalog")

    @property
    def interim(self) -> Table:
        """The joined listing and detail histories, before parsing."""
        return StagingTable(
            self.spark, f"{self.root}/interim/listing_details", schemas.INTERIM
        )

    @property
    def clean(self) -> Table:
        """The typed, validated records that the warehouse is loaded from."""
        return StagingTable(
            self.spark, f"{self.root}/processed/clean_listings", schemas.CLEAN
        )

    @property
    def model_table(self) -> Table:
        """The ads used in the price study, enriched from the catalog."""
        return self.table("processed/model_table", schemas.MODEL_TABLE)

    @property
    def rescued_model_table(self) -> Table:
        """The model table after unmatched ads were retried."""
        return self.table("processed/model_table_v2", schemas.MODEL_TABLE)

    @property
    def warehouse(self) -> KeyedTable:
        """One row per ad, with source history line numbers so that later records take precedence.

        The schema comes from the latest snapshot, because a full reload changes the column types.
        """
        table = KeyedTable(
            self.spark,
            self.warehouse_dir,
            schemas.CLEAN,
            self._start_of("warehouse_ads"),
            key=["id"],
            combine=latest_per_ad,
        )
        return replace(table, schema=table.snapshot_schema())

    def _holder(self, name: str) -> Table:
        """Return the lake table backing a landed input; most inputs are never written to."""
        match name:
            case "listing_raw":
                return self.listings
            case "detail_raw":
                return self.details
            case "warehouse_ads":
                return self.warehouse
        return self.table(
            f"raw/{name}", schemas.INPUT_SCHEMAS[name], self.input_path(name)
        )

    def _start_of(self, name: str) -> str | None:
        return None if self.from_nothing else self.input_path(name)


def latest_per_ad(records: DataFrame) -> DataFrame:
    """Deduplicate clean records by ad id, keeping the one with the latest source line numbers."""
    return keep_last(records, ["id"], schemas.SOURCE_LINES.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the current rows of a table in a data directory."""
    return Lake.for_reports(spark, data_dir).read(name)


def read_spread(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but repartition small tables across all cores."""
    return Lake.for_reports(spark, data_dir).read_spread(name)
