"""Tests that sequence packing preserves every token and uses a near-minimal number of sequences."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from forecourt.llm.packing import PIECE_COLUMNS, assemble_sequences, pack_documents
from forecourt.llm.packing_plan import plan_sequences, solve_fractional
from forecourt.llm.queries import packed_pieces
from tests.llm.corpus import documents, generate_random_words, stored_rows, tally


def expected_pieces(tokenizer, rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece_idx, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            pieces[
                doc_id, piece_idx, start, stop - start, zlib.crc32(ids[start:stop])
            ] += 1
    return pieces


def validate_and_measure_sequences(pieces: list, capacity: int) -> list[int]:
    """Assert that pieces are contiguous and within capacity; return each sequence's token count."""
    token_counts = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
    assert max(token_counts.values()) <= capacity
    return list(token_counts.values())


@pytest.mark.parametrize(
    ("shortest", "longest", "each", "waste"),
    [
        (1, 257, 30, 0.01),
        (1, 50, 40, 0.01),
        (63, 130, 500, 0.04),
        (1, 200, 10**10, 0.005),
    ],
)
def test_plan_packs_all_pieces_within_waste_tolerance(shortest, longest, each, waste):
    demand = np.zeros(257, np.int64)
    demand[shortest:longest] = np.random.default_rng(6).poisson(
        each, longest - shortest
    )
    plan = plan_sequences(demand)
    lower_bound = math.ceil(demand @ np.arange(257) / 256)
    packed_counts = sum(
        count * np.bincount(lengths, minlength=257) for lengths, count in plan.items()
    )
    assert np.array_equal(packed_counts, demand) and max(map(sum, plan)) <= 256
    assert sum(plan.values()) <= (1 + waste) * lower_bound
    assert sum(solve_fractional(demand).values()) == pytest.approx(
        lower_bound, rel=0.05
    )


def test_beats_best_fit_decreasing_on_its_worst_case():
    # Best-fit decreasing needs 11,000 sequences for this input.
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert sum(plan_sequences(demand).values()) <= 9_010


def test_packing_and_assembly_preserve_edge_case_rows(spark, tokenizer):
    rng = random.Random(7)
    rows = [(n, " ".join(generate_random_words(rng, n))) for n in range(40)]
    rows += [(40, None), (41, " the" * 63), (42, " the" * 64), (43, " the" * 127)]
    rows += [(44, " the" * 30_000), (45, "twice"), (45, "twice"), (None, "nameless")]
    packed_df = pack_documents(documents(spark, rows), capacity=64)
    pieces = packed_df.collect()
    assert tally(packed_df, *PIECE_COLUMNS) == expected_pieces(tokenizer, rows, 64)
    validate_and_measure_sequences(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        ids = sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
        assert zlib.crc32(ids) == row.ids_crc32


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_query_packs_all_tokens_near_optimally(spark, folders, tokenizer):
    rows = [
        (row["doc_id"], row["text"])
        for row in stored_rows(folders["medium"], "documents")
    ]
    packed_df = packed_pieces(spark, folders["medium"])
    assert tally(packed_df, *PIECE_COLUMNS) == expected_pieces(tokenizer, rows, 1024)
    lengths = validate_and_measure_sequences(packed_df.collect(), 1024)
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 1024)
