"""Fuzzy matching of each key to its most similar choice, using equi-joins instead of a cross join.

Three filters prune candidate pairs before scoring, without introducing false negatives:

1. Digit masking: keys that differ only in digits, such as the years of one model, share a masked
   *shape*. Masking never shortens the longest common subsequence, so keys can only be similar if
   their shapes are.
2. Prefix filtering: similar shapes share many character n-grams at nearby positions (Gravano et
   al., VLDB 2001), so they share at least one of their rarest (Xiao et al., WWW 2008). Only those
   n-grams are used as join keys, which also keeps very frequent ones out of the join.
3. Signature filtering: a 64-bit signature of each shape's characters gives an upper bound on a
   pair's score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.similarity import (
    character_signature,
    ratio_upper_bound,
    min_lcs_length,
    sort_words,
    lcs_ratio,
)
from forecourt.operators.lookup import LookupTable

# Below this cutoff, strings can match without sharing a bigram.
MIN_BIGRAM_CUTOFF = 67


class FuzzyIndex:
    """An n-gram index of a column's distinct values, for matches scoring at least ``cutoff``.

    ``blocks`` lists blocking columns on which a search can require an exact match. Blank strings
    never match.
    """

    def __init__(
        self, choices: DataFrame, column: str, cutoff: float, blocks: Sequence[str] = ()
    ):
        if not 0 < cutoff <= 100:
            raise ValueError(f"cutoff must be above 0 and at most 100, not {cutoff}")
        self.column, self.cutoff = column, cutoff
        self._gram_size = 2 if cutoff >= MIN_BIGRAM_CUTOFF else 1
        # Each small row fans out into many pairs, which Spark's partition sizing cannot predict.
        self._tasks = choices.sparkSession.sparkContext.defaultParallelism

        block_aliases = {name: f"choice_{name}" for name in blocks}
        entries = _texts(
            choices.withColumnsRenamed(block_aliases),
            column,
            "choice",
            [*block_aliases.values()],
        )
        self._entries = LookupTable(
            entries, ["choice_shape"], longest=F.max(F.length("choice_shape"))
        )
        ngrams = self._grams(_get_match_forms(self._entries.table, "choice"), "choice")
        frequencies = ngrams.groupBy("gram").agg(F.count("*").alias("frequency"))
        self._frequency = LookupTable(frequencies, ["gram"])
        self._postings = LookupTable(self._rarest(ngrams, "choice", cutoff), ["gram"])

    def best_match(
        self,
        rows: DataFrame,
        column: str,
        within: Sequence[str] = (),
        sure_from: float = 0,
    ) -> DataFrame:
        """Return the best choice and its ``score`` for each distinct key that has a match.

        Ties go to the smallest choice. Candidates must match on the ``within`` blocking columns.
        Setting ``sure_from`` above the cutoff probes fewer n-grams: all matches scoring at least
        ``sure_from`` are still found, but weaker ones may be missed. Reported scores remain exact.
        """
        max_choice_length = self._entries.figures["longest"] or 0
        keys = _texts(rows, column, "key", within).filter(
            min_lcs_length(F.length("key_words") + max_choice_length, self.cutoff)
            <= max_choice_length
        )
        shape_pairs = LookupTable(
            self._similar_shapes(keys, max(sure_from, self.cutoff)), ["key_shape"]
        )
        candidates = shape_pairs.attach(keys.repartition(self._tasks), "inner")
        candidates = self._entries.attach(candidates, "inner")
        for name in within:
            candidates = candidates.filter(F.col(name) == F.col(f"choice_{name}"))
        best = F.min(F.struct((-F.col("score")).alias("loss"), "choice"))
        return (
            candidates.withColumn("score", lcs_ratio("key_words", "choice_words"))
            .filter(F.col("score") >= self.cutoff)
            .groupBy(F.col("key").alias(column), *within)
            .agg(best.choice.alias(self.column), (-best.loss).alias("score"))
        )

    def _similar_shapes(self, keys: DataFrame, sure_from: float) -> DataFrame:
        """Return the (key shape, choice shape) pairs that score at least the cutoff."""
        key_length = F.col("key_length")
        choice_length = F.col("choice_length")
        total_length = key_length + choice_length
        min_lcs = min_lcs_length(total_length, self.cutoff)
        min_shared_ngrams = self._shared_grams(min_lcs, total_length)
        score_upper_bound = ratio_upper_bound(
            F.col("key_bits"), F.col("choice_bits"), total_length
        )
        position_offset = F.col("key_at") - F.col("choice_at")
        is_candidate = (
            (min_lcs <= F.least(key_length, choice_length))
            & position_offset.between(min_lcs - choice_length, key_length - min_lcs)
            & (F.least("key_remaining", "choice_remaining") >= min_shared_ngrams)
        )
        shapes = _get_match_forms(keys, "key").repartition(
            self._tasks, "key_shape", "key_length"
        )
        probes = self._rarest(self._grams(shapes, "key"), "key", sure_from)
        return (
            self._postings.attach(probes, "inner")
            .filter((score_upper_bound >= self.cutoff) & is_candidate)
            .select("key_shape", "key_length", "choice_shape")
            .distinct()
            .filter(lcs_ratio("key_shape", "choice_shape") >= self.cutoff)
            .drop("key_length")
        )

    def _grams(self, shapes: DataFrame, side: str) -> DataFrame:
        """Pad each shape at both ends and explode it into n-grams with their positions."""
        shape = F.col(f"{side}_shape")
        position_col = f"{side}_at"
        ngram_size = self._gram_size
        padding = F.lit("\n" * (ngram_size - 1))
        return (
            shapes.withColumn("characters", F.sort_array(F.split(shape, "")))
            .withColumn(f"{side}_bits", character_signature(F.col("characters")))
            .drop("characters")
            .withColumn(
                position_col,
                F.explode(
                    F.sequence(F.lit(1), F.col(f"{side}_length") + ngram_size - 1)
                ),
            )
            .withColumn(
                "gram",
                F.substring(
                    F.concat(padding, shape, padding), position_col, ngram_size
                ),
            )
        )

    def _rarest(self, ngrams: DataFrame, side: str, cutoff: float) -> DataFrame:
        """Apply the prefix filter: keep n-grams that could be a matching pair's rarest shared one.

        ``{side}_remaining`` is the n-gram's 1-based rank within its shape, most frequent first.
        """
        frequency_window = Window.partitionBy(
            f"{side}_shape", f"{side}_length"
        ).orderBy(F.desc_nulls_last("frequency"), F.desc("gram"), F.desc(f"{side}_at"))
        # The shortest possible match requires the fewest shared n-grams.
        total_length = F.col(f"{side}_length") * 200 / (200 - cutoff)
        min_shared_ngrams = F.floor(
            self._shared_grams(total_length * cutoff / 200, total_length)
        )
        return (
            self._frequency.attach(ngrams)
            .withColumn(f"{side}_remaining", F.row_number().over(frequency_window))
            .filter(F.col(f"{side}_remaining") >= min_shared_ngrams)
            .drop("frequency")
        )

    def _shared_grams(self, lcs_length: Column, total_length: Column) -> Column:
        """Return a lower bound on the n-grams two strings share, given their LCS length."""
        overlap = self._gram_size - 1
        return lcs_length + overlap - overlap * (total_length - 2 * lcs_length)


def _texts(rows: DataFrame, column: str, side: str, blocks: Sequence[str]) -> DataFrame:
    """Return distinct non-null values as ``side``, with their sorted words and masked shape."""
    return (
        rows.filter(F.isnotnull(column))
        .select(F.col(column).alias(side), *blocks)
        .distinct()
        .withColumn(f"{side}_words", sort_words(side))
        .withColumn(f"{side}_shape", F.translate(f"{side}_words", "123456789", "0" * 9))
    )


def _get_match_forms(texts: DataFrame, side: str) -> DataFrame:
    shape = F.col(f"{side}_shape")
    shapes = texts.select(shape).filter(shape != "").distinct()
    return shapes.withColumn(f"{side}_length", F.length(shape))
