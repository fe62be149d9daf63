"""Language identification with a string kernel.

The kernel of two texts is the cosine similarity of their character n-gram sets, with all lengths up
to ``MAX_NGRAM_LENGTH`` combined into one set. A one-vs-rest ridge regression per language is fitted
in the span of a few landmark texts (the Nystrom approximation).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import (
    list_column,
    counts_to_offsets,
    run_starts,
    split_batches,
    text_slices,
)
from forecourt.llm.frames import select_id_and_text, repartition_if_small
from forecourt.operators.ordered import get_top_k_rows
from forecourt.scratch import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 20
# Maximum number of labelled training rows, split equally across languages.
TRAINING_ROWS = 8_000
LANDMARKS = 512
MAX_LANGUAGES = 256
RIDGE = 1e-2
# Each training text is augmented with one excerpt of up to this many words to cover short inputs.
EXCERPT_WORDS = 8
# Inverse softmax temperature. Regression outputs are near 1 for the true language and 0 for others.
SHARPNESS = 8.0

_LETTER = r"\p{L}"
# Limits per matrix product: approximate bytes of text, at most 64 rows, and landmark n-gram count.
_PRODUCT_BYTES = 128 << 10
_ROW_BYTES = _PRODUCT_BYTES // 64
_PRODUCT_NGRAMS = 8192


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier whose ``weights`` has a row per landmark n-gram and a column per language.

    The weights are the landmarks' presence matrix times their dual coefficients. By associativity,
    a text's presence vector times the weights equals its kernel row times those coefficients.
    """

    languages: list[str]
    ngrams: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and its ``score`` from 0 to 1.

        Ties go to the first language. A text that is null or has no letters is ``und`` with score
        0, as is every text if the model is empty.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            probs = self.shares(texts)
            has_letters = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            probs[~has_letters.to_numpy(zero_copy_only=False)] = 0
            probs = np.column_stack([np.zeros(len(texts)), probs])
            labels = pa.array([UNDETERMINED, *self.languages]).take(
                probs.argmax(axis=1)
            )
            return pa.StructArray.from_arrays(
                [labels, probs.max(axis=1)], ["lang_pred", "score"]
            )

        # Mark as nondeterministic so Catalyst evaluates the UDF once, however many fields are used.
        predict_udf = F.arrow_udf(
            predict_batch, "lang_pred string, score double"
        ).asNondeterministic()
        return predict_udf(text)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax of the regression outputs, one row per text."""
        scores = np.zeros((len(texts), len(self.languages)))
        ngram_index = _build_ngram_index(self.ngrams)
        for rows in text_slices(texts, _PRODUCT_BYTES, _ROW_BYTES):
            features, feature_ids = _presence_matrix(
                texts[rows], ngram_index, len(self.ngrams)
            )
            scores[rows] = features @ self.weights[feature_ids]
        exp_scores = np.exp(
            SHARPNESS * (scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        )
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    See :meth:`LanguageModel.predict`. Duplicate rows and rows with null ids are preserved.
    """
    predicted = repartition_if_small(select_id_and_text(docs)).select(
        "doc_id", model.predict("text").alias("predicted")
    )
    return predicted.select("doc_id", "predicted.*")


def fit_language_model(
    labelled: DataFrame, training_rows: int = TRAINING_ROWS, landmarks: int = LANDMARKS
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text``, ignoring rows with a null label or no letters.

    Tasks compute the kernel of their texts against the landmarks and return only its sufficient
    statistics. Data collected to the driver is bounded by ``landmarks`` and the n-gram hash space.
    """
    spark = labelled.sparkSession
    valid = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    valid = valid.select("lang", "text", F.xxhash64("text").alias("draw"))
    text_hashes = checkpoint(valid.drop("text").distinct())
    counts = dict(text_hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    languages = sorted(counts)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not languages:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32))

    sample_keys = _sample_per_language(
        text_hashes, counts, quota=max(training_rows // len(languages), 1)
    )
    sample = valid.join(F.broadcast(sample_keys), ["lang", "draw"]).distinct()
    n_partitions = min(spark.sparkContext.defaultParallelism, 16)
    sample = checkpoint(sample.repartition(n_partitions))
    landmark_docs = sample.filter(F.col("place") <= max(landmarks // len(languages), 1))
    spectra = landmark_docs.mapInArrow(
        _landmark_spectra, "draw long, ngrams array<int>"
    ).toArrow()
    ngrams, basis = _landmark_matrix(spectra.sort_by("draw")["ngrams"].combine_chunks())

    landmarks_bc = spark.sparkContext.broadcast(
        (ngrams, np.packbits(basis, axis=1), basis.shape[1])
    )
    compute_sums = partial(_kernel_sums, shared=landmarks_bc, languages=languages)
    partial_sums = sample.mapInArrow(compute_sums, "sums binary")
    totals = sum(np.frombuffer(row.sums) for row in partial_sums.collect()).reshape(
        basis.shape[1], -1
    )
    landmarks_bc.unpersist()
    return LanguageModel(
        languages, ngrams, _solve_ridge(basis, *np.hsplit(totals, [basis.shape[1]]))
    )


def ngram_spectrum(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct lowercased n-gram in at most 4,096 texts."""
    padded = [f" {text} " for text in pc.utf8_lower(texts.fill_null("")).to_pylist()]
    if len(padded) == 1 and len(padded[0]) > _PRODUCT_BYTES:
        # Process a long text in overlapping chunks, so memory does not grow with its length.
        seen = np.zeros(1 << NGRAM_BITS, bool)
        for start in range(0, len(padded[0]), _PRODUCT_BYTES):
            seen[
                _ngram_keys(
                    [padded[0][start : start + _PRODUCT_BYTES + MAX_NGRAM_LENGTH]]
                )
            ] = True
        keys = np.flatnonzero(seen)
    else:
        keys = np.sort(_ngram_keys(padded))
        keys = keys[run_starts(keys)].astype(np.int64)
    return keys >> NGRAM_BITS, keys & (1 << NGRAM_BITS) - 1


def _ngram_keys(padded: list[str]) -> np.ndarray:
    """Return every n-gram's hash, with its text index packed into the high bits."""
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )
    lengths = [len(text) for text in padded]
    text_bits = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << NGRAM_BITS, lengths
    )
    ends = counts_to_offsets(lengths)[1:]
    keys = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.uint32)
    hashes = np.ones(len(code_points), np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes ^= hashes >> 15
        hashes += np.roll(code_points, -offset)
        hashes *= 0x9E3779B1
        np.bitwise_or(text_bits, hashes >> 32 - NGRAM_BITS, out=keys[offset])
        # Replace an n-gram that crosses a text boundary with its leading unigram.
        boundary_idx = np.maximum(ends[:, None] - np.arange(1, offset + 1), 0).ravel()
        keys[offset, boundary_idx] = keys[0, boundary_idx]
    return keys.ravel()


def _sample_per_language(
    text_hashes: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Return each language's ``quota`` lowest hashes, prefiltering to about twice that many."""
    fractions = [(2 * quota + 100) / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[F.col("lang")]
    return get_top_k_rows(
        text_hashes.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction),
        quota,
        ["draw"],
        ["lang"],
    )


def _build_ngram_index(ngrams: np.ndarray) -> np.ndarray:
    """Map every possible hash to its index in ``ngrams``, or to ``len(ngrams)`` if absent."""
    ngram_index = np.full(1 << NGRAM_BITS, len(ngrams), np.int32)
    ngram_index[ngrams] = np.arange(len(ngrams))
    return ngram_index


def _presence_matrix(
    texts: pa.Array, ngram_index: np.ndarray, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return L2-normalised presence vectors over the known n-grams found, and their indices."""
    text_idx, ngrams = ngram_spectrum(texts)
    vocab_ids = ngram_index[ngrams].astype(np.int64)
    seen = np.zeros(vocab_size + 1, bool)
    seen[vocab_ids] = True
    feature_ids = np.flatnonzero(seen[:-1])
    # Out-of-vocabulary n-grams map to an extra last column and only contribute to the norm.
    column_index = np.full(vocab_size + 1, len(feature_ids))
    column_index[feature_ids] = np.arange(len(feature_ids))
    features = np.zeros((len(texts), len(feature_ids) + 1), np.float32)
    features[text_idx, column_index[vocab_ids]] = (
        np.bincount(text_idx).astype(np.float32) ** -0.5
    )[text_idx]
    return features[:, :-1], feature_ids


def _landmark_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _PRODUCT_BYTES, _ROW_BYTES):
        text_idx, ngrams = ngram_spectrum(batch["text"])
        ngrams = list_column(
            ngrams.astype(np.int32), counts_to_offsets(np.bincount(text_idx))
        )
        yield pa.record_batch({"draw": batch["draw"], "ngrams": ngrams})


def _landmark_matrix(spectra: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the landmarks' n-gram vocabulary and the n-gram by landmark presence matrix."""
    ngrams, rows = np.unique(spectra.flatten().to_numpy(), return_inverse=True)
    basis = np.zeros((len(ngrams), len(spectra)), bool)
    basis[rows, pc.list_parent_indices(spectra).to_numpy()] = True
    return ngrams, basis


def _kernel_sums(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Compute [K'K | K'Y] for this partition. The landmark side of K is not yet normalised."""
    ngrams, packed_basis, n_landmarks = shared.value
    ngram_index = _build_ngram_index(ngrams)
    sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
    for batch in split_batches(batches, _PRODUCT_BYTES, _ROW_BYTES):
        excerpts = map(_excerpt, batch["text"].to_pylist(), batch["draw"].to_pylist())
        targets = np.eye(len(languages))[
            list(map(languages.index, batch["lang"].to_pylist()))
        ]
        for texts in (batch["text"], pa.array(excerpts)):
            features, feature_ids = _presence_matrix(texts, ngram_index, len(ngrams))
            kernel = np.zeros((len(texts), n_landmarks))
            for chunk in np.array_split(
                np.arange(len(feature_ids)), len(feature_ids) // _PRODUCT_NGRAMS + 1
            ):
                basis = np.unpackbits(
                    packed_basis[feature_ids[chunk]], axis=1, count=n_landmarks
                )
                kernel += features[:, chunk] @ basis.astype(np.float32)
            sums += kernel.T @ np.hstack([kernel, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _excerpt(text: str, draw: int) -> str:
    words = text.split()
    start = draw // EXCERPT_WORDS % len(words)
    return " ".join(words[start : start + 1 + draw % EXCERPT_WORDS])


def _solve_ridge(
    basis: np.ndarray, gram: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Solve the ridge regressions and convert their dual coefficients into n-gram weights."""
    chunks = np.array_split(basis, len(basis) // _PRODUCT_NGRAMS + 1)
    landmark_gram = sum(
        chunk.T.astype(np.float32) @ chunk.astype(np.float32) for chunk in chunks
    )
    scale = np.diag(landmark_gram)[:, None].astype(np.float64) ** -0.5
    # Diagonal jitter keeps the system non-singular when two landmarks are nearly identical.
    system = scale * (gram + RIDGE * landmark_gram) * scale.T + 1e-6 * np.eye(len(gram))
    coefficients = scale * np.linalg.solve(system, scale * moments)
    return np.vstack([chunk @ coefficients for chunk in chunks]).astype(np.float32)
