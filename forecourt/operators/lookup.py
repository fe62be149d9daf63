"""Lookup and salted joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from forecourt.scratch import checkpoint, checkpoint_with_metrics

# Session configs: the broadcast size threshold and the maximum rows of a single key per task.
BROADCAST_BYTES_CONF = "spark.forecourt.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.forecourt.hotKeyRows"
CONF_DEFAULTS = {BROADCAST_BYTES_CONF: 32 << 20, HOT_KEY_ROWS_CONF: 50_000}
MAX_SPLITS = 100_000

# A frequent key covers over 1 / HEAD_KEYS of all rows, so there are fewer than HEAD_KEYS of them.
HEAD_KEYS = 50_000

# Size of one 64-bit Bloom filter word when stored as a row of a broadcast table.
BYTES_PER_WORD = 64


class LookupTable:
    """A lookup table with few rows per key, materialized and sized once for joins to large inputs.

    Uses a broadcast join if the table fits the broadcast threshold, otherwise :func:`skew_join`.
    Joins are null-safe. A lookup without keys has at most one row, which is collected eagerly and
    applied to every input row.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **measures: Column):
        self.keys = list(keys)
        if keys:
            self.table, self.figures = checkpoint_with_metrics(
                table, bytes=_estimate_size_bytes(table), **measures
            )
        else:
            self.table = table
            self.figures = {"bytes": 0, "only_row": table.first()}

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        return self.figures["bytes"] <= _get_int_conf(self.table, BROADCAST_BYTES_CONF)

    @property
    def join_side(self) -> DataFrame:
        """The table hinted for a join without skew: broadcast if small, otherwise sort-merge."""
        return self.table.hint("broadcast" if self.is_small else "merge")

    def attach(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join the lookup table to ``rows``; ``how`` is left, inner, left_semi or left_anti."""
        if not self.keys:
            values = self.figures["only_row"] or [None] * len(self.table.columns)
            fields = zip(self.table.schema, values)
            return rows.withColumns(
                {f.name: F.lit(value).cast(f.dataType) for f, value in fields}
            )
        if self.is_small:
            return _join(rows, F.broadcast(self.table), self.keys, how)
        return skew_join(rows, self.table.hint("merge"), self.keys, how)

    def attach_to_few(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Like :meth:`attach`, but prefilter stored rows so most non-matches skip the shuffle."""
        if self.is_small:
            return self.attach(rows, how)
        candidate_df, unmatched_df = self.sift(rows)
        joined_df = self.attach(candidate_df, how)
        if how in ("inner", "left_semi"):
            return joined_df
        return joined_df.unionByName(unmatched_df, allowMissingColumns=True)

    def sift(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches without shuffling them.

        Uses a Bloom filter capped at the broadcast threshold, so a larger table only raises the
        false positive rate. Rows with the same key always end up in the same output.
        """
        # Equal keys of different types hash differently.
        if rows.select(*self.keys).dtypes != self.table.select(*self.keys).dtypes:
            return rows, rows.limit(0)
        n_words = max(
            1, _get_int_conf(self.table, BROADCAST_BYTES_CONF) // BYTES_PER_WORD
        )
        key_hash = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
        word_index = F.expr(f"pmod({key_hash}, {n_words})")
        mask = F.expr(" | ".join(bits))
        bloom_filter = checkpoint(
            self.table.groupBy(word_index.alias("_word")).agg(
                F.bit_or(mask).alias("_marks")
            )
        )
        probed_df = rows.withColumn("_word", word_index).join(
            F.broadcast(bloom_filter), "_word", "left"
        )
        might_match = F.col("_marks").bitwiseAND(mask).eqNullSafe(mask)
        candidate_df = probed_df.filter(might_match)
        unmatched_df = probed_df.filter(~might_match)
        return candidate_df.drop("_word", "_marks"), unmatched_df.drop(
            "_word", "_marks"
        )


def join_by_key_frequency(
    rows: DataFrame, table: DataFrame, keys: list[str], count: str
) -> DataFrame:
    """Left-join a uniquely keyed table whose ``count`` column is the key's frequency in ``rows``.

    If the full table is too large to broadcast, only its most frequent keys are broadcast. They
    usually cover most rows, so only the long tail is shuffled.
    """
    lookup = LookupTable(table, keys, rows=F.sum(count))
    if lookup.is_small:
        return lookup.attach(rows).drop(count)
    frequent_keys = LookupTable(
        lookup.table.filter(F.col(count) * HEAD_KEYS > lookup.figures["rows"]), keys
    )
    tail_df = lookup.attach(frequent_keys.attach(rows, "left_anti"))
    return frequent_keys.attach(rows, "inner").union(tail_df).drop(count)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    identities: tuple[str, str] | None = None,
) -> DataFrame:
    """Run a null-safe equi-join, salting each hot key across as many tasks as it needs.

    Each hot key gets a salt grid: a left row is replicated along one grid row, a right row along
    one grid column. Other keys are not split. With ``identities`` (a row ID column per side), both
    sides are counted and salted; this supports inner and left joins. Otherwise, the right side
    must have few rows per key, and left rows are salted by input partition ID.
    """
    hot_keys = _find_hot_keys(left, right if identities else right.limit(0), keys)
    if hot_keys is None:
        return _join(left, right, keys, how)
    # Both kinds of salt are deterministic across task retries, regardless of row order.
    salts = (
        list(map(F.xxhash64, identities))
        if identities
        else [F.spark_partition_id(), F.lit(0)]
    )

    def salt_and_replicate(
        df: DataFrame, salt: Column, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            _join(df, F.broadcast(hot_keys), keys, "left")
            .fillna(1, [salt_axis, replica_axis])
            .withColumn(f"{salt_axis}_no", F.pmod(salt, salt_axis))
            .withColumn(
                f"{replica_axis}_no",
                F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1)),
            )
            .withColumn("_cell", F.col("_rows_no") * MAX_SPLITS + F.col("_columns_no"))
            .drop("_rows", "_rows_no", "_columns_no")
        )

    salted_left = salt_and_replicate(left, salts[0], "_rows", "_columns")
    salted_right = salt_and_replicate(right, salts[1], "_columns", "_rows").drop(
        "_columns"
    )
    salted_right = salted_right.withColumn("_found", F.lit(True)).hint("merge")
    joined_df = _join(salted_left, salted_right, [*keys, "_cell"], how)
    if identities:
        # A key with several grid columns always has matches; drop non-matches from empty columns.
        joined_df = joined_df.filter(F.col("_found") | (F.col("_columns") == 1))
    return joined_df.drop("_columns", "_found", "_cell")


def _find_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Return a broadcastable table of hot keys and their salt grid sizes, or None if no key is hot.

    A key's cost is its left row count times its right; grids keep the cost per cell within the limit.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts = tagged_keys.groupBy(*keys).agg(
        F.greatest(F.count_if("_left"), F.lit(1.0)).alias("_rows"),
        F.greatest(F.count_if(~F.col("_left")), F.lit(1.0)).alias("_columns"),
    )
    n_left = F.col("_rows")
    n_right = F.col("_columns")
    limit = _get_int_conf(left, HOT_KEY_ROWS_CONF)
    while True:
        over_limit = counts.filter(n_left * n_right > limit)
        counts, metrics = checkpoint_with_metrics(
            over_limit, bytes=_estimate_size_bytes(counts)
        )
        if metrics["bytes"] <= CONF_DEFAULTS[BROADCAST_BYTES_CONF]:
            break
        # Fewer keys exceed a higher limit, so the table eventually fits in a broadcast.
        limit *= 4
    # Square cells minimize row replication; use wider cells when the left side is small.
    n_columns = F.ceil(n_right / F.greatest(F.lit(math.sqrt(limit)), limit / n_left))
    splits = {
        "_rows": F.ceil(n_left * n_right / n_columns / limit),
        "_columns": n_columns,
    }
    splits = {axis: F.least(count, F.lit(MAX_SPLITS)) for axis, count in splits.items()}
    return counts.withColumns(splits) if metrics["bytes"] else None


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _estimate_size_bytes(df: DataFrame) -> Column:
    """Estimate hash table size: row and field overhead plus non-numeric values' string lengths."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in non_numeric_cols
    ]
    row_size_expr = " + ".join([f"{48 + 8 * len(df.columns)}L", *length_exprs])
    return F.expr(f"coalesce(sum({row_size_expr}), 0)")


def _get_int_conf(df: DataFrame, name: str) -> int:
    return int(df.sparkSession.conf.get(name, str(CONF_DEFAULTS[name])))
