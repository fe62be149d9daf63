"""Jobs that ingest CSV files from external tools. Malformed files or records never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.columns import coerce_numbers, conform_to_schema
from forecourt.operators.ordered import add_row_numbers
from forecourt.operators.profiling import null_counts
from forecourt.reporting import log_metrics
from forecourt.scratch import observe, checkpoint_with_metrics
from forecourt.session import run_concurrently
from forecourt.sources import schemas
from forecourt.sources.csv_files import read_external_csv
from forecourt.sources.csv_texts import parse_csv_records
from forecourt.sources.lake import Lake
from forecourt.sources.tables import Table

# Lineage columns identifying an imported record's source file and position.
PROVENANCE = {"file_id": schemas.BIGINT, "record_no": schemas.BIGINT}
IMPORTED_RECORD = schemas.schema(
    schemas.schema(**PROVENANCE, kind=schemas.TEXT),
    schemas.LISTING_HISTORY,
    schemas.DETAIL_FIELDS,
)

# History file headers match the column names, apart from this alternative spelling.
HISTORY_COLUMN_ALIASES = {"anio": ["anio", "año"]}
# Maps each catalog column to its header in the official spreadsheet.
CATALOG_HEADERS = {
    "codigo": "Código",
    "anio": "Año",
    "tipo": "Tipo",
    "marca": "Marca",
    "modelo": "Modelo",
    "version_modelo": "Versión",
    "puertas": "Puertas",
    "cilindrada_cc": "Cilindrada (CC)",
    "potencia_hp": "Potencia (HP)",
    "combustible": "Combustible",
    "transmision": "Transmisión",
    "traccion": "Tracción",
    "tasacion": "Tasación",
    "permiso": "Permiso",
}


def import_csv(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite both history tables with the records from the delivered listing and detail files.

    Records keep their raw text and are numbered in delivery order. A record is rejected if it has
    more fields than its header or lacks an id of 1 to 18 digits.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    if lake.judged_fetches.is_written():
        # Reset the processed fetches: any landed page may have ads missing from the new history.
        processed_fetches = lake.judged_fetches
        processed_fetches.replace(
            processed_fetches.read().limit(0), processed_fetches.last_label()
        )
    listings, details = run_concurrently(
        spark,
        lambda: _import_history(lake, "listing", lake.listings),
        lambda: _import_history(lake, "detail", lake.details),
    )
    return listings.union(details)


def import_catalog(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Overwrite the vehicle catalog with the delivered edition, coercing invalid numbers to null.

    A record with more fields than its header is rejected.
    """
    lake = Lake.open(spark, data_dir, lake_dir)
    headers = {name: [header] for name, header in CATALOG_HEADERS.items()}
    records = parse_csv_records(_read_csv_files(lake, "catalog"), headers)
    records, observation = observe(records, rejected=F.count_if(~F.col("fits")))
    typed_records = coerce_numbers(records.filter("fits"), schemas.SPEC_CATALOG)
    catalog = lake.catalog.with_columns(**PROVENANCE)
    metrics = catalog.replace(
        typed_records, **null_counts(typed_records.select(*headers))
    )
    log_metrics(
        "catalog_imported",
        imported=metrics.pop("rows"),
        **observation.get,
        nulls=metrics
    )
    return catalog.read().select(*PROVENANCE, *headers)


def land_csv(
    spark: SparkSession, data_dir: str, *, table: str, source: str
) -> DataFrame:
    """Load CSV files of any size with a common header into an input table that must not exist."""
    lake = Lake.open(spark, data_dir, data_dir)
    source_df = read_external_csv(spark, source, schemas.INPUT_SCHEMAS[table])
    source_df.write.parquet(lake.input_path(table))
    landed_df = spark.read.parquet(lake.input_path(table))
    log_metrics("csv_landed", table=table, rows=landed_df.count())
    return landed_df


def _read_csv_files(lake: Lake, kind: str) -> DataFrame:
    return lake.read_spread("csv_files").filter(F.col("kind") == kind)


def _import_history(lake: Lake, kind: str, history: Table) -> DataFrame:
    columns = [name for name in history.schema.names if name != "line_no"]
    headers = {name: HISTORY_COLUMN_ALIASES.get(name, [name]) for name in columns}
    is_valid = F.coalesce(
        F.col("fits") & F.col("id").rlike(r"\A[0-9]{1,18}\z"), F.lit(False)
    )
    records, read_metrics = checkpoint_with_metrics(
        parse_csv_records(_read_csv_files(lake, kind), headers),
        rejected=F.count_if(~is_valid),
    )
    if "destacado" in headers:
        is_boolean = F.lower("destacado").isin("true", "false")
        records = records.withColumn(
            "destacado", F.when(is_boolean, F.col("destacado"))
        )
    numbered = add_row_numbers(records.filter(is_valid), list(PROVENANCE))
    history = history.with_columns(**PROVENANCE)
    write_metrics = history.replace(numbered.withColumnRenamed("place", "line_no"))
    log_metrics(
        "history_imported", history=kind, imported=write_metrics["rows"], **read_metrics
    )
    return conform_to_schema(
        history.read().withColumn("kind", F.lit(kind)), IMPORTED_RECORD
    )
