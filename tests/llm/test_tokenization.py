"""Tests for split-and-merge tokenization against whole-text encoding by the tokenizers library."""

import hashlib
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.byte_bpe import encode, load_vocabulary
from forecourt.llm.queries import token_round_trip
from forecourt.llm.tokenization import (
    merge_token_ids,
    decode_documents,
    encode_documents,
    bisect_text,
)
from tests.llm.corpus import documents, generate_random_words, stored_rows, tally

FRAGMENTS = [
    *" \n\t\r\xa0\x1c\x85　'sldé1.!=語🙂́",
    *(
        "  ",
        "'ll",
        "'re",
        " the",
        "aaaaaaa",
        "00000",
        "-" * 40,
        "<|endoftext|>",
        "<|end",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@settings(max_examples=150, deadline=None, database=None)
@given(
    alphabet=st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=8),
    seed=st.integers(0, 1 << 30),
    leaf_bytes=st.integers(20, 700),
)
def test_merged_tokens_match_reference_for_any_split(
    vocabulary, tokenizer, alphabet, seed, leaf_bytes
):
    text = "".join(random.Random(seed).choices(alphabet, k=501))
    encoded_chunks = [
        encode(vocabulary, chunk) for chunk in bisect_text(text, leaf_bytes)
    ]
    assert (
        merge_token_ids(vocabulary, encoded_chunks).tolist()
        == tokenizer.encode(text).ids
    )


def test_encodes_long_whitespace_runs(vocabulary, tokenizer):
    text = (
        "a" + "\n" * 1_200_000 + "b" + "\n" * 120_000 + "<|endoftext|>" + "\n" * 120_000
    )
    assert encode(vocabulary, text).tolist() == tokenizer.encode(text).ids


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip(spark, tokenizer):
    long_text = " ".join(generate_random_words(random.Random(5), 20_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (3, long_text[9:]),
        (None, "a" * 9_001),
    ]
    rows += [(4, "語🙂" * 2_000), (5, "<|endoftext|>" * 500), (6, " x\0"), (6, " x\0")]
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), leaf_bytes=1_000)
    )
    expected = [
        (i, tuple(tokenizer.encode(text or "").ids), text or "") for i, text in rows
    ]
    assert Counter(
        (i, tuple(ids), text) for i, ids, text in decoded_df.collect()
    ) == Counter(expected)


def test_decoding_handles_null_and_invalid_token_ids(spark, tokenizer):
    rows = [(1, None), (2, [15496, None, -3, 99_999]), (3, [8582, 15496])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>")
    )
    expected = {1: "", 2: "Hello", 3: tokenizer.decode([8582, 15496])}
    assert dict(decoded_df.select("doc_id", "text").collect()) == expected


def test_handles_empty_input(spark):
    assert decode_documents(encode_documents(documents(spark, []))).count() == 0


def test_query_matches_reference_tokenizer(spark, folders, tokenizer):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = Counter()
    for row in stored_rows(folders["medium"], "documents"):
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[
            row["doc_id"],
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(decoded),
        ] += 1
    assert tally(token_round_trip(spark, folders["medium"])) == expected
