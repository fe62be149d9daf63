"""Repeated batch lookups against a large static table, without reshuffling it for each batch."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.lookup import LookupTable
from forecourt.scratch import materialize_bucketed

# Maximum number of range predicates covering a batch's keys, used for file and page skipping.
KEY_RANGES = 32


class ClusteredTable:
    """A table materialized once, bucketed and sorted by an integer key with few rows per value."""

    def __init__(self, table: DataFrame, key: str):
        self.key = key
        self.rows = materialize_bucketed(table, key)

    def matching(self, batch: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch, without shuffling the table.

        Small key sets are broadcast; large ones are shuffled to match the table's buckets. The
        result keeps its bucketing for downstream joins or aggregations on the key.
        """
        key = F.col(self.key)
        batch_keys = LookupTable(
            batch.select(key).distinct(), [self.key], low=F.min(key), high=F.max(key)
        )
        if batch_keys.figures["low"] is None:
            return self.rows.limit(0)
        range_width = (batch_keys.figures["high"] - batch_keys.figures["low"]) / (
            KEY_RANGES - 1
        ) + 1
        ranges = (
            batch_keys.table.groupBy(F.floor(key / range_width))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        pruned_df = self.rows.filter(
            reduce(or_, (key.between(low, high) for _, low, high in ranges))
        )
        return pruned_df.join(batch_keys.join_side, self.key, "left_semi").select(
            *self.rows.columns
        )
