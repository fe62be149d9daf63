"""Select documents that resemble a target corpus using importance resampling.

Two generative models over hashed n-grams are fitted, one on the target documents and one on all
documents. The ratio of their likelihoods is a document's importance weight, and the documents with
the k highest log weights plus Gumbel noise are a weighted sample without replacement (Xie et al.,
"Data Selection for Language Models via Importance Resampling", 2023).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import mix64, split_batches
from forecourt.llm.frames import hash_bucket, select_id_and_text, repartition_if_small
from forecourt.llm.words import Words
from forecourt.operators.lookup import LookupTable
from forecourt.operators.ordered import add_row_numbers
from forecourt.scratch import checkpoint

# Hash buckets for word unigrams and bigrams; word-shape n-grams use a second range of equal size.
BUCKETS = 1 << 13
# Total pseudo-count for smoothing the target model towards the raw distribution.
PRIOR_NGRAMS = 4 * BUCKETS
# Log weights of longer texts are normalised to this many words to avoid length bias.
PASSAGE_WORDS = 64
# One in this many labelled documents is held out of the target model to calibrate k.
HOLDOUT_MODULUS = 4
# Cost of dropping a good document relative to keeping a bad one.
FALSE_NEGATIVE_COST = 3


def resample_by_importance(
    docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Sample ``k`` documents by importance weight. ``labels`` has ``doc_id`` and boolean ``good``.

    Good documents are the target. ``k`` defaults to the number of documents above the weight
    threshold that best separates held-out good documents from bad ones, or to all documents if
    either class is missing.

    Returns one row per input row: ``doc_id``, ``n_words``, ``log_weight``, the noisy
    ``sampling_key``, its 1-based ``rank`` with ties broken by the smaller id, and ``kept``. A text
    that is null or has no words has null weight, key and rank and is never kept. Null labels are
    ignored, and conflicting labels count as bad. Rows with the same id, including null, get the
    same noise.
    """
    doc_labels = labels.filter(F.col("good").isNotNull() & F.col("doc_id").isNotNull())
    doc_labels = LookupTable(
        doc_labels.groupBy("doc_id").agg(F.min("good").alias("good")), ["doc_id"]
    )
    is_holdout = hash_bucket(HOLDOUT_MODULUS, "doc_id") == 0
    texts = repartition_if_small(select_id_and_text(docs))
    is_target = F.coalesce(F.col("good") & ~is_holdout, F.lit(False))
    log_ratios = fit_log_ratios(
        doc_labels.attach(texts).select("text", is_target.alias("target"))
    )

    compute_weights = partial(_compute_log_weights, log_ratios=log_ratios)
    weighted = texts.mapInArrow(
        compute_weights, "doc_id long, n_words long, log_weight double"
    )
    weighted = checkpoint(
        weighted.withColumn("sampling_key", F.col("log_weight") + _gumbel_noise(seed))
    )
    candidates = weighted.filter(F.col("n_words") > 0)
    if k is None:
        k = _calibrate_sample_size(doc_labels.attach(candidates), is_holdout)
    ranked = add_row_numbers(candidates, [-F.col("sampling_key"), "doc_id"])
    return (
        ranked.withColumnRenamed("place", "rank")
        .unionByName(weighted.filter(F.col("n_words") == 0), allowMissingColumns=True)
        .withColumn("kept", F.coalesce(F.col("rank") <= k, F.lit(False)))
    )


def fit_log_ratios(texts: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio between the ``target`` texts and all texts."""
    counts = (
        texts.mapInArrow(_count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()
    )
    buckets, raw_counts, target_counts = (
        counts[name].to_numpy() for name in counts.column_names
    )
    raw_probs = raw_counts / max(raw_counts.sum(), 1)
    target_probs = (target_counts + PRIOR_NGRAMS * raw_probs) / (
        target_counts.sum() + PRIOR_NGRAMS
    )
    log_ratios = np.zeros(2 * BUCKETS)
    log_ratios[buckets] = np.log(target_probs / raw_probs)
    return log_ratios


def ngram_buckets(words: Words) -> list[np.ndarray]:
    """Return the unigram and bigram hash buckets for each word and for its word shape.

    A shape encodes the classes of the first two characters and the last, and whether the word
    repeats the previous one. This captures all-caps text, symbol noise and keyword stuffing even
    in out-of-vocabulary words.
    """
    doc_starts = words.first[:-1][words.counts > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[doc_starts] = 0
        return shifted

    char_classes = _character_classes()
    tokens, last_pos = words.hashes(), words.ends - 1
    shapes = (tokens == lag(tokens)).astype(np.uint64)
    for pos in (words.starts, np.minimum(words.starts + 1, last_pos), last_pos):
        shapes = shapes << 8 | char_classes[words.data[pos]]
    return [
        (hashes & BUCKETS - 1).view(np.int64) + bucket_offset
        for bucket_offset, unigrams in ((0, tokens), (BUCKETS, mix64(shapes)))
        for hashes in (unigrams, mix64(unigrams + 3 * lag(unigrams)))
    ]


def _character_classes() -> np.ndarray:
    """Classify each byte as uppercase, digit or other letter; each symbol is its own class."""
    char_classes = np.arange(256, dtype=np.uint64)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[0x80:] = ord("a")
    return char_classes


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in split_batches(batches):
        words = Words(batch["text"])
        is_target = np.repeat(
            batch["target"].to_numpy(zero_copy_only=False), words.counts
        )
        for buckets in ngram_buckets(words):
            raw_counts += np.bincount(buckets, minlength=len(raw_counts))
            target_counts += np.bincount(buckets[is_target], minlength=len(raw_counts))
    seen = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {"bucket": seen, "raw": raw_counts[seen], "target": target_counts[seen]}
    )


def _compute_log_weights(
    batches: Iterator[pa.RecordBatch], log_ratios: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        word_log_ratios = sum(log_ratios[buckets] for buckets in ngram_buckets(words))
        totals = np.bincount(words.owners(), word_log_ratios, len(batch))
        log_weights = totals * PASSAGE_WORDS / np.maximum(words.counts, PASSAGE_WORDS)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "log_weight": pa.array(
                    log_weights, pa.float64(), mask=words.counts == 0
                ),
            }
        )


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and id, so that a retried task draws the same sample."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) + 0.5
    ) / 2.0**52
    return -F.log(-F.log(uniform))


def _calibrate_sample_size(labelled: DataFrame, is_holdout: Column) -> int:
    """Count the documents above the threshold that minimises cost on the held-out labels.

    Length normalisation bounds the log weights, and therefore the size of the collected histogram.
    """
    histogram = (
        labelled.groupBy(F.floor("log_weight").alias("weight"))
        .agg(
            F.count("*"),
            F.count_if(F.col("good") & is_holdout),
            F.count_if(~F.col("good")),
        )
        .collect()
    )
    bins, n_docs, n_good, n_bad = np.array(sorted(histogram), np.int64).reshape(-1, 4).T
    if not n_good.any() or not n_bad.any():
        return int(n_docs.sum())
    thresholds = np.arange(bins[0], bins[-1] + 2)
    split_idx = np.searchsorted(bins, thresholds)
    cost = np.append(
        0, np.cumsum(FALSE_NEGATIVE_COST * HOLDOUT_MODULUS * n_good - n_bad)
    )[split_idx]
    best_idx = np.flatnonzero(cost == cost.min())
    return int(n_docs[split_idx[best_idx[len(best_idx) // 2]] :].sum())
