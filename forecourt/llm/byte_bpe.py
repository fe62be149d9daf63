"""Byte-level BPE tokenization using a vocabulary file in the ``tokenizers`` library's format."""

import json
import os
import re
from itertools import pairwise

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

DEFAULT_FILE = "byte_bpe_50k.json"
MAX_FILE_BYTES = 64 << 20

# Pre-tokenization regex for byte-level BPE. Merges apply only within each match.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++\z|\s+(?!\S)|\s+"
)
# The regex cannot backtrack over whitespace runs much longer than this.
MAX_WHITESPACE_RUN = 100_000


def load_vocabulary(path: str | None = None) -> tiktoken.Encoding:
    """Load an encoder that produces the same token ids as ``tokenizers``, about five times as fast.

    The default file is read from the ``TOKENIZER_DIR`` directory. A file is rejected if it requires
    anything beyond byte-level merges applied in token id order.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    if not _is_plain_byte_bpe(config):
        raise ValueError(f"{path} is not a byte-level BPE whose ids follow its merges")
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = _byte_alphabet()
    ranks = {
        token.translate(char_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        os.path.basename(path),
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the vocabulary so that executors do not need access to the file."""
    return spark.sparkContext.broadcast(load_vocabulary(path))


def encode(vocabulary: tiktoken.Encoding, text: str) -> np.ndarray:
    """Encode text as token ids. Special token strings are encoded as their special tokens."""
    split_offsets = (
        _find_whitespace_splits(vocabulary, text)
        if len(text) > MAX_WHITESPACE_RUN
        else []
    )
    chunks = [
        text[start:stop] for start, stop in pairwise([0, *split_offsets, len(text)])
    ]
    token_ids = [
        vocabulary.encode_to_numpy(chunk, allowed_special="all") for chunk in chunks
    ]
    return np.concatenate(token_ids).view(np.int32)


def _find_whitespace_splits(vocabulary: tiktoken.Encoding, text: str) -> list[int]:
    """Return the offsets where ``SPLIT_PATTERN`` would end oversized whitespace runs before a word."""
    special_tokens = tuple(vocabulary.special_tokens_set)
    runs = re.finditer(r"[^\S\x1c-\x1f]{64,}", text)
    ends = (run.end() for run in runs if run.end() - run.start() > MAX_WHITESPACE_RUN)
    return [
        end - 1
        for end in ends
        if end < len(text) and not text.startswith(special_tokens, end)
    ]


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_supported = (
        model["type"] == "BPE"
        and not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not model.get("end_of_word_suffix")
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
    )
    if not is_supported:
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _byte_alphabet() -> dict[int, int]:
    """Return the mapping from vocabulary code points to byte values.

    Visible Latin-1 characters map to their own byte; other bytes use code points from U+0100 up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))
