"""Generators for synthetic users, connections and posts at any scale.

Every value is derived from a hash of the seed and the row number, so the output is independent of partitioning.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    sequence,
    split,
    timestamp_seconds,
    transform,
    when,
)

from kithnet.functions.hashing import SEED, draw
from kithnet.functions.times import DAY, epoch_micros

CONSONANTS, VOWELS = "bdfghklmnprstvz", "aeiou"
EXAMPLE_DOMAINS = ["example.com", "example.net", "example.org"]

# Number of initial users connected in a chain, so that even a tiny graph has two-hop paths.
CHAIN_USERS = 10

SHORTEST_POST, LONGEST_POST = 6, 14
POSTING_PERIOD = 365 * DAY


def _random_choice(
    choices: Sequence[str], seed: int, salt: str, *keys: Column | str
) -> Column:
    return get(
        split(lit(" ".join(choices)), " "),
        draw(len(choices), seed, salt, *keys).cast("int"),
    )


def _random_word(
    n_syllables: int, seed: int, salt: str, *keys: Column | str, capital: bool = False
) -> Column:
    """Generate a pseudo-random word of `n_syllables` syllables. `capital` affects only its capitalization."""
    syllables = [consonant + vowel for consonant in CONSONANTS for vowel in VOWELS]
    first_syllables = (
        [syllable.capitalize() for syllable in syllables] if capital else syllables
    )
    return concat(
        *(
            _random_choice(
                syllables if i else first_syllables, seed, f"{salt} {i}", *keys
            )
            for i in range(n_syllables)
        )
    )


def synth_users(spark: SparkSession, n: int, seed: int = SEED) -> DataFrame:
    """Generate users 0 to n - 1 with synthetic names, usernames and email addresses."""

    def build_full_name(separator: str, capital: bool) -> Column:
        given_name = _random_word(2, seed, "given", "id", capital=capital)
        family_name = _random_word(3, seed, "family", "id", capital=capital)
        return concat_ws(separator, given_name, family_name)

    users = spark.range(n).select(
        "id",
        build_full_name(" ", True).alias("name"),
        build_full_name(".", False).alias("username"),
    )
    email = concat_ws(
        "@", "username", _random_choice(EXAMPLE_DOMAINS, seed, "domain", "id")
    )
    return users.withColumn("email", email).withColumnRenamed("id", "user_id")


def synth_connections(
    spark: SparkSession, n_users: int, n: int, seed: int = SEED
) -> DataFrame:
    """Generate a short chain, then uniformly sampled edges up to n in total. Drops self-loops but keeps duplicates."""
    chain_length = min(n_users, CHAIN_USERS) - 1
    samples = spark.range(max(n, chain_length) if n_users >= 2 else 0).toDF("draw_no")

    def build_endpoint(name: str, offset: int) -> Column:
        random_user_id = draw(max(n_users, 1), seed, name, "draw_no")
        return (
            when(col("draw_no") < chain_length, col("draw_no") + offset)
            .otherwise(random_user_id)
            .alias(name)
        )

    return samples.select(
        "draw_no", build_endpoint("user_a", 0), build_endpoint("user_b", 1)
    ).filter("user_a != user_b")


def synth_posts(
    spark: SparkSession, n_users: int, n: int, as_of: datetime, seed: int = SEED
) -> DataFrame:
    """Generate one-sentence posts 0 to n - 1 with uniformly sampled authors and timestamps in the year up to `as_of`."""
    word_count = SHORTEST_POST + draw(
        LONGEST_POST - SHORTEST_POST + 1, seed, "length", "id"
    )
    remaining_words = transform(
        sequence(lit(2), word_count),
        lambda pos: _random_word(2, seed, "word", "id", pos),
    )
    sentence = concat_ws(
        " ", _random_word(2, seed, "opening", "id", capital=True), remaining_words
    )
    age_seconds = draw(int(POSTING_PERIOD.total_seconds()) + 1, seed, "age", "id")
    return spark.range(n if n_users else 0).select(
        col("id").alias("post_id"),
        draw(max(n_users, 1), seed, "author", "id").alias("user_id"),
        concat(sentence, lit(".")).alias("content"),
        timestamp_seconds(epoch_micros(as_of) // 1_000_000 - age_seconds).alias(
            "created_at"
        ),
    )
