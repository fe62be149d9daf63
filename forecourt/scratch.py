"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_init_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> str:
    """This session's folder below ``spark.checkpoint.dir``.

    Only a local session may leave the setting out: it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _init_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint and truncate its lineage."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    observed, observation = observe(df, **measures)
    return checkpoint(observed), observation.get


def materialize_parquet(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to the scratch directory as Parquet and read it back.

    Prefer this to :func:`checkpoint` for large, wide data: Parquet is smaller and supports column
    pruning and predicate pushdown.
    """
    path = new_scratch_path(df.sparkSession, "table")
    clustered = df.hint("rebalance", partition_by) if partition_by else df
    clustered.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize_parquet`, but bucketed and sorted by ``key``.

    Joins and aggregations on the key then avoid shuffling this data. Spark reads bucketing metadata
    only from its catalog, so the table stays registered until the DataFrame is resolved.
    """
    spark = df.sparkSession
    table_name = f"buckets_{uuid.uuid4().hex}"
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def observe(df: DataFrame, **measures: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics, computed during the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    return df.observe(observation, *metric_exprs), observation
