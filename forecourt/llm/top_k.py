"""Exact top-k search by integer inner product over pairs of query and data blocks."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import to_padded_matrix
from forecourt.llm.cover_tree import DualTreeSearch
from forecourt.llm.frames import hash_bucket, finite_vectors
from forecourt.operators.ordered import get_top_k_rows
from forecourt.scratch import checkpoint_with_metrics

NEIGHBOURS = 10
SCALE = 1024
# Components per block: 8,192 vectors of 64 dimensions. A task holds one query and one data block.
BLOCK_VALUES = 1 << 19

_RESULT_COLUMNS = ("query_id", "vec_id", "score")


def top_inner_products(
    queries: DataFrame,
    embeddings: DataFrame,
    k: int = NEIGHBOURS,
    scale: int = SCALE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` inner products, quantising components to ``floor(scale * x)``.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a 1-based ``rank``,
    ``vec_id`` and ``score``, with fewer than ``k`` rows if there are too few candidates. Ties go to
    the smaller ID, and a query never matches its own ID. Vectors that are null, have a null or
    non-finite component or have a null ID are excluded. Shorter vectors are zero-padded. For
    duplicate IDs, see :func:`~forecourt.llm.frames.finite_vectors`.
    """
    queries, num_query_blocks, query_dim = _quantise(queries, scale, block_values)
    data, num_data_blocks, data_dim = _quantise(embeddings, scale, block_values)
    max_dim = max(query_dim, data_dim, 1)

    def group_by_block_pair(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        bucketed_df = vectors.withColumn(
            block_col, hash_bucket(num_blocks, "vec_id").cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
        )
        return replicated_df.groupBy("query_block", "data_block")

    def search(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(data_table):
            return pa.table(
                [pa.array([], pa.int64())] * len(_RESULT_COLUMNS), _RESULT_COLUMNS
            )
        inputs = [
            (table["vec_id"].to_numpy(), to_padded_matrix(table["vector"], max_dim))
            for table in (query_table, data_table)
        ]
        return pa.table(
            DualTreeSearch(*inputs[0], *inputs[1], k).run(), _RESULT_COLUMNS
        )

    candidates = (
        group_by_block_pair(
            queries, "query_block", num_query_blocks, "data_block", num_data_blocks
        )
        .cogroup(
            group_by_block_pair(
                data, "data_block", num_data_blocks, "query_block", num_query_blocks
            )
        )
        .applyInArrow(search, ", ".join(f"{name} long" for name in _RESULT_COLUMNS))
    )
    top_k_df = get_top_k_rows(candidates, k, [F.desc("score"), "vec_id"], ["query_id"])
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _quantise(
    embeddings: DataFrame, scale: int, block_values: int
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors quantised to integers, the block count and the maximum dimension."""
    vectors, metrics = checkpoint_with_metrics(
        finite_vectors(embeddings).dropna(),
        rows=F.count("*"),
        width=F.max(F.size("vector")),
    )
    max_dim = metrics["width"] or 0
    quantised = F.transform("vector", lambda x: F.floor(x.cast("double") * scale))
    num_blocks = max(math.ceil(metrics["rows"] * max_dim / block_values), 1)
    return vectors.withColumn("vector", quantised), num_blocks, max_dim
