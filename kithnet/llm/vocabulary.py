"""Byte-level BPE tokenizer file loading and regex pre-tokenization."""

import base64
import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

# Letters and numbers added in Unicode 14 to 16. Tokenizer libraries support them, but Java 17 does not.
_RECENT_LETTERS = """
    0870-0887 0889-088E 08B5 08C8-08C9 0C5D 0CDD 170D 171F 1B4C 1C89-1C8A 2C2F 2C5F 9FFD-9FFF A7C0-A7C1 A7CB-A7CD
    A7D0-A7D1 A7D3 A7D5-A7DC A7F2-A7F4 10570-1057A 1057C-1058A 1058C-10592 10594-10595 10597-105A1 105A3-105B1
    105B3-105B9 105BB-105BC 105C0-105F3 10780-10785 10787-107B0 107B2-107BA 10D4A-10D65 10D6F-10D85 10EC2-10EC4
    10F70-10F81 11071-11072 11075 1123F-11240 11380-11389 1138B 1138E 11390-113B5 113B7 113D1 113D3 11740-11746
    11AB0-11ABF 11BC0-11BE0 11F02 11F04-11F10 11F12-11F33 12F90-12FF0 1342F 13441-13446 13460-143FA 16100-1611D
    16A70-16ABE 16D40-16D6C 18CFF 1AFF0-1AFF3 1AFF5-1AFFB 1AFFD-1AFFE 1B11F-1B122 1B132 1B155 1DF00-1DF1E
    1DF25-1DF2A 1E030-1E06D 1E290-1E2AD 1E4D0-1E4EB 1E5D0-1E5ED 1E5F0 1E7E0-1E7E6 1E7E8-1E7EB 1E7ED-1E7EE
    1E7F0-1E7FE 2A6DE-2A6DF 2B735-2B739 2EBF0-2EE5D 31350-323AF
"""
_RECENT_NUMBERS = """
    10D40-10D49 116D0-116E3 11BF0-11BF9 11F50-11F59 16130-16139 16AC0-16AC9 16D70-16D79 1CCF0-1CCF9 1D2C0-1D2D3
    1E4F0-1E4F9 1E5F1-1E5FA
"""


def _unicode_category_pattern(category: str, extra_ranges: str) -> str:
    """Build a regex class for a Unicode category. Extra ranges are checked only for code points unassigned in the JVM."""
    ranges = "".join(re.sub(r"\w+", r"\\x{\g<0>}", extra_ranges).split())
    return rf"[\p{{{category}}}[\p{{Cn}}&&[{ranges}]]]"


_LETTER = _unicode_category_pattern("L", _RECENT_LETTERS)
_NUMBER = _unicode_category_pattern("N", _RECENT_NUMBERS)

# Java matches an explicit list of Latin-1 characters with a single lookup, much faster than a Unicode category.
_LATIN_LETTER = f"[{''.join(filter(str.isalpha, map(chr, range(256))))}]"

# The GPT-2 split pattern (Radford et al., 2019) in Java syntax. The first alternative is a fast path for the third.
SPLIT_PATTERN = (
    rf"(?U) ?{_LATIN_LETTER}+{_LETTER}*"
    rf"|'(?:s|t|re|ve|m|ll|d)| ?{_LETTER}+| ?{_NUMBER}+| ?[^\s{_LETTER}{_NUMBER}]+|\s+(?!\S)|\s+"
)


def split_words(text: Column, pattern: str = SPLIT_PATTERN) -> Column:
    """Split text into BPE pre-tokens: words with their leading space, numbers, punctuation and whitespace."""
    return regexp_extract_all(text, lit(pattern), 0)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a .tiktoken file. A token's rank is also its id."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([value]) not in ranks for value in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def _byte_characters() -> list[str]:
    """Return the byte-to-character table for .json files. Space and unprintable bytes map to code points from 256 up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            value
            if chr(value).isprintable() and value != 32
            else next(unused_code_points)
        )
        for value in range(256)
    ]


@dataclass(frozen=True)
class MergeTable:
    """BPE lookup tables: token id per byte, (rank, merged id) per id pair, and special tokens that are never split."""

    byte_symbols: list[int]
    merges: dict[tuple[int, int], tuple[int, int]]
    special_strings: list[str]

    @classmethod
    def read(cls, path: str | Path) -> "MergeTable":
        """Read a byte-level BPE tokenizer in the .json format of the `tokenizers` library."""
        tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
        model = tokenizer["model"]
        pre_tokenizer = tokenizer["pre_tokenizer"] or {}
        added_tokens = tokenizer["added_tokens"]
        unsupported = [
            tokenizer["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            [
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ],
        )
        unsupported += (
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        return cls(
            [vocab[char] for char in _byte_characters()],
            merges,
            [token["content"] for token in added_tokens],
        )
