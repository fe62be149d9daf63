"""Synthetic documents and embeddings, and helpers for checking results by brute force."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "a b block component_id copies count document good ids kept leaf length n_removed n_words "
    "page_key part place rank rows score start target vector votes odd.name"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_conflicting_columns(df.coalesce(3))


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    df = spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    return with_conflicting_columns(df.coalesce(3))


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abdeéilmnorstu"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 19))) for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tally(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset, for comparisons that ignore order but count duplicates."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}
