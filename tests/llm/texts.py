"""Test data and helpers for the corpus tests. All texts are synthetic, including the deliberately malformed ones."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "x",
    "two words",
    "  It's  they'RE we'll I'd   \n\n done.  ",
    "tab\tand\x0bvertical\x0cfeed\rreturn\x1cseparator\x85next\xa0hard wide　end",
    "nul\x00byte and ﻿mark",
    "ÉCOLE École école İstanbul Straße ǅ é",
    "数据处理很有趣。これはテストです！한국어 문장",
    "👩‍👩‍👧‍👦 🇫🇷 ok 𝔘𝔫𝔦 a\U00011f04b 1\U0001e4f12 a\U000323b0b",
    "12345678901234567890 3.14 ½ ٣٤ #$%&*|<> !!! ...",
    "before<|endoftext|>after <|endoftext|><|endoftext|>  <|endoftext",
    "a a a a a a a a a a a a",
    "same line\nsame line\n\n\nsame line \n \n \nsame line",
]

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = "record key spans known unwanted verdict word count node size term position label statistics a.b".split()


def words(
    count: int, seed: int, syllables: str = "ba de fi go lu ma ne po ri su ta vo"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def sentences(count: int, seed: int, length: int = 10, **options: str) -> list[str]:
    all_words = words(count * length, seed, **options)
    return [
        " ".join(all_words[start : start + length]).capitalize() + "."
        for start in range(0, len(all_words), length)
    ]


def generate_prose(count: int, seed: int, **options: str) -> str:
    """Generate `count` ten-word sentences, three per line."""
    all_sentences = sentences(count, seed, **options)
    return "\n".join(
        " ".join(all_sentences[start : start + 3]) for start in range(0, count, 3)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential document IDs starting at 0."""
    return make_dataframe(
        spark, "doc_id long, text string", enumerate(texts)
    ).repartition(3)


def add_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def get_sample_dir(scale_factor: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def read_sample_rows(table: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{get_sample_dir(scale_factor)}/{table}.parquet").to_pylist()


def write_corpus(
    folder: Path, texts: Iterable[str | None] = (), **tables: list[tuple]
) -> str:
    """Write the corpus tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    tables.setdefault(
        "documents",
        [
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in enumerate(texts)
        ],
    )
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)
