"""Tests for token encoding, decoding and counting against tiktoken and Hugging Face tokenizers."""

import hashlib
import re

import pytest
import tiktoken
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from kithnet.llm import byte_pairs, queries
from kithnet.llm.token_counts import count_tokens
from kithnet.llm.vocabulary import MergeTable, read_ranks, split_words, tokenizer_file
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import make_dataframe, rows

pytestmark = pytest.mark.concurrent

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

RANKS = read_ranks(tokenizer_file(queries.TRAINING_VOCABULARY))
MERGES = MergeTable.read(tokenizer_file(queries.COUNTING_VOCABULARY))
COUNTING_TOKENIZER = Tokenizer.from_file(
    str(tokenizer_file(queries.COUNTING_VOCABULARY))
)

LONG_WORDS = [
    "x" * 20_001,
    "".join(texts.words(900, 1)),
    "=" * 1_500,
    " " * 700 + "end",
    "数据" * 400,
    "9" * 333,
]
STRESS_TEXTS = [
    *EDGE_CASE_TEXTS,
    *LONG_WORDS,
    texts.generate_prose(3_000, 2),
    texts.generate_prose(5, 3),
    texts.generate_prose(5, 3),
]


def build_reference_encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("shared_words", [0, 50, byte_pairs.MAX_CACHED_WORDS])
def test_token_ids_match_reference_and_round_trip(spark, shared_words):
    encoded_df = byte_pairs.encode(
        documents(spark, STRESS_TEXTS), RANKS, shared_words=shared_words
    )
    actual = collect_by_doc_id(byte_pairs.decode(encoded_df, RANKS))
    encoder = build_reference_encoder(RANKS)
    for doc_id, text in enumerate(STRESS_TEXTS):
        assert actual[doc_id]["token_ids"] == encoder.encode_ordinary(text or "")
        assert actual[doc_id]["decoded"] == (text or "").encode()


def test_merges_cascade_backward_across_windows(spark):
    # Each pair has a lower rank than the previous one, so the last byte determines all earlier merges.
    word = (
        "".join(
            first + second
            for first in "abcdefg"
            for second in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
        )
        + "z"
    )
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {word[i : i + 2].encode(): 1_000 - i for i in range(len(word) - 1)}
    actual = collect_by_doc_id(
        byte_pairs.encode(documents(spark, [word, word[:-1]]), ranks)
    )
    expected = build_reference_encoder(ranks).encode_ordinary_batch([word, word[:-1]])
    assert [actual[0]["token_ids"], actual[1]["token_ids"]] == expected


def test_encodes_large_ids_and_tokens_unreachable_by_merges(spark):
    ranks = {bytes([value]): value for value in range(256)}
    ranks |= {
        b"ab": 0xD7FF,
        b"cd": 0xD800,
        b"ef": 0xF6FF,
        b"gh": 0xFEFF,
        b"abcd": 200_000,
        b"xyz": byte_pairs.MAX_RANK,
    }
    corpus = ["efab\ncdef\nghab\nabcdef\nxyz\nxyzxyz\n\x00"] * 2 + ["xyz abgh"]
    actual = collect_by_doc_id(byte_pairs.encode(documents(spark, corpus), ranks))
    assert [actual[n]["token_ids"] for n in range(3)] == build_reference_encoder(
        ranks
    ).encode_ordinary_batch(corpus)


def test_pre_tokenization_matches_reference_across_code_points(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(0x33500)
        if not 0xD800 <= code_point < 0xE000
    )
    [(actual,)] = rows(documents(spark, [all_chars]).select(split_words(col("text"))))
    assert actual == [
        all_chars[start:end]
        for _, (start, end) in COUNTING_TOKENIZER.pre_tokenizer.pre_tokenize_str(
            all_chars
        )
    ]


def test_decode_skips_unknown_ids(spark):
    ids_df = make_dataframe(
        spark,
        "ids array<int>",
        [([RANKS[b"a"], None, -1, 10**6, RANKS[b"b"]],), ([],), (None,)],
    )
    assert rows(
        byte_pairs.decode(ids_df.toDF("token_ids"), RANKS).select("decoded")
    ) == [(b"ab",), (b"",), (None,)]


@pytest.mark.parametrize("text", ["text", "upper(text)"])
def test_encoding_does_not_shuffle_texts_or_inline_lookup_tables(spark, capsys, text):
    docs = spark.read.parquet(f"{texts.get_sample_dir()}/documents.parquet").withColumn(
        "text", expr(text)
    )
    byte_pairs.decode(byte_pairs.encode(docs, RANKS), RANKS).explain("formatted")
    plan = capsys.readouterr().out
    operators = re.findall(
        r"([A-Z]\w+).*\(\d+\)$", plan.partition("\n\n")[0], re.MULTILINE
    )
    assert operators == ["AdaptiveSparkPlan", "Project", "Project", "Project", "Scan"]
    assert not re.search(r"\btable\d+#", plan)
    assert len(plan) < 100_000


def test_token_counts_match_reference(spark):
    actual = collect_by_doc_id(
        count_tokens(documents(spark, STRESS_TEXTS), MERGES, limit=12)
    )
    for doc_id, text in enumerate(STRESS_TEXTS):
        n_tokens = len(COUNTING_TOKENIZER.encode(text or "", add_special_tokens=False))
        expected = {
            "n_bytes": len((text or "").encode()),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > 12,
        }
        assert actual[doc_id] == {"doc_id": doc_id, "text": text, **expected}


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="plain byte-level"):
        MergeTable.read(tokenizer_file("word_bpe_49k.json"))


def test_token_queries_match_reference_on_sample_documents(spark):
    round_trip_rows = collect_by_doc_id(
        queries.token_round_trip(spark, texts.get_sample_dir())
    )
    token_count_rows = collect_by_doc_id(
        queries.token_counts(spark, texts.get_sample_dir())
    )
    encoder = build_reference_encoder(RANKS)
    for doc in texts.read_sample_rows("documents"):
        token_ids, text_bytes = (
            encoder.encode_ordinary(doc["text"]),
            doc["text"].encode(),
        )
        digests = [
            hashlib.sha256(value).hexdigest()
            for value in (",".join(map(str, token_ids)).encode(), text_bytes)
        ]
        assert list(round_trip_rows[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(token_ids),
            *digests,
        ]
        n_tokens = len(COUNTING_TOKENIZER.encode(doc["text"], add_special_tokens=False))
        assert list(token_count_rows[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(text_bytes),
            n_tokens,
            n_tokens > 512,
        ]
