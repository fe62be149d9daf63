"""Stream files from a landing directory and upsert each micro-batch into a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecourt.reporting import log_metrics
from forecourt.sources import schemas
from forecourt.sources.tables import KeyedTable


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory using the input table's declared schema."""
    reader = spark.readStream.schema(schemas.INPUT_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def upsert_stream(
    table: KeyedTable,
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    every: str | None = None,
) -> DataFrame:
    """Transform and upsert each micro-batch, then return the table's contents.

    By default the query processes the available data and stops. If ``every`` is a trigger interval
    such as ``5 minutes``, it keeps running. The checkpoint is stored under the table's path, so the
    next call resumes after the last completed batch. Replaying a batch after a crash is idempotent.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        log_metrics(
            "batch_stored",
            table=table.path,
            batch=batch_id,
            keys=table.upsert(transform(batch)),
        )

    query = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/_stream")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(upsert_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()
