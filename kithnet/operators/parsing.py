"""Parsing and validation of raw text. Every line gets a `status`, so invalid ones can be quarantined, not dropped.

`lines` has one row per line of a single feed: `line_id` in arrival order, `file_name`, `line_no` and `line`.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    get,
    isnull,
    length,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, StructType

from kithnet import schemas
from kithnet.functions.csv_text import csv_fields, is_decimal, parse_id, parse_time
from kithnet.functions.json_text import (
    json_id,
    json_integer,
    json_number,
    json_object,
    json_string,
)
from kithnet.operators.skew import skew_safe_lookup
from kithnet.weights import CONTROL, TREATMENT, Weights

OK = "ok"

# Maximum length, in code points, of an experiment arm or interaction type in the engagement log.
MAX_LABEL_LENGTH = 50

_PARSERS = {
    schemas.LONG: parse_id,
    schemas.TIME: parse_time,
    schemas.TEXT: lambda text: text,
}


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed definition: its schema, required id columns and optional deduplication key (the last line is kept)."""

    name: str
    schema: StructType
    required: Collection[str]
    key: str | None = None


CSV_FEEDS = {
    feed.name: feed
    for feed in (
        CsvFeed("users", schemas.USERS, required=["user_id"], key="user_id"),
        CsvFeed("connections", schemas.CONNECTIONS, required=["user_a", "user_b"]),
        CsvFeed("posts", schemas.POSTS, required=["post_id"], key="post_id"),
    )
}


def is_ok() -> Column:
    """Return a predicate that matches rows whose `status` is 'ok'."""
    return col("status") == OK


def _with_column_once(df: DataFrame, value: Column, name: str) -> DataFrame:
    """Add an expensive column through a generator, which stops the optimizer from inlining it into filters."""
    return df.select("*", explode_outer(array(value)).alias(name))


def _any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def parse_csv_lines(lines: DataFrame, feed: CsvFeed) -> DataFrame:
    """Add a status and the typed fields to each line, skipping headers and empty lines.

    The status is the first that applies of 'malformed', 'bad_id', 'bad_time' and 'ok'. The fields are null
    for the first three. 'superseded' is assigned separately by `mark_superseded`.
    """
    df = _with_column_once(
        lines.filter("line_no != 1 AND line != ''"), csv_fields(col("line")), "_fields"
    )
    raw_values = {
        field.name: get("_fields", index) for index, field in enumerate(feed.schema)
    }
    parsed_values = {
        field.name: _PARSERS[field.dataType](raw_values[field.name])
        for field in feed.schema
    }

    def has_invalid_field(data_type: DataType) -> Column:
        is_invalid = lit(False)
        for name in (
            field.name for field in feed.schema if field.dataType == data_type
        ):
            is_invalid |= parsed_values[name].isNull() & (
                raw_values[name].isNotNull() | lit(name in feed.required)
            )
        return is_invalid

    status = (
        when(~array_size("_fields").eqNullSafe(len(feed.schema)), "malformed")
        .when(has_invalid_field(schemas.LONG), "bad_id")
        .when(has_invalid_field(schemas.TIME), "bad_time")
        .otherwise(OK)
    )
    fields = {name: when(is_ok(), value) for name, value in parsed_values.items()}
    return df.withColumn("status", status).withColumns(fields).drop("_fields")


def mark_superseded(parsed: DataFrame, key: str) -> DataFrame:
    """Mark all but the last valid line for each key as 'superseded'."""
    duplicate_keys = (
        parsed.filter(is_ok())
        .groupBy(key)
        .agg(F.max("line_id").alias("_last"), count("*").alias("_lines"))
        .filter("_lines > 1")
    )
    status = when(col("line_id") < col("_last"), "superseded").otherwise(col("status"))
    return (
        skew_safe_lookup(parsed, duplicate_keys, key, "left")
        .withColumn("status", status)
        .select(*parsed.columns)
    )


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values in each column of each file, and report its `value_count`.

    Values are aggregated by file and field count first, so headers join to a few rows per file instead of every line.
    """
    df = _with_column_once(
        lines.filter("line != ''"), csv_fields(col("line")), "fields"
    )
    cells = df.select(
        "file_name",
        "line_no",
        array_size("fields").alias("width"),
        posexplode("fields"),
    )
    column_key = ["file_name", "width", "pos"]
    value = col("col")
    type_checks = {
        "bigint": parse_id(value).isNotNull(),
        "double": is_decimal(value),
        "timestamp": parse_time(value).isNotNull(),
    }
    narrowest_type = coalesce(
        *(when(bool_and(check), name) for name, check in type_checks.items())
    )
    profiles = (
        cells.filter((col("line_no") > 1) & value.isNotNull())
        .groupBy(*column_key)
        .agg(narrowest_type.alias("narrowest"), count("*").alias("value_count"))
    )
    return (
        cells.filter("line_no = 1")
        .join(profiles, column_key, "left")
        .selectExpr(
            "file_name",
            "pos + 1 AS column_no",
            "coalesce(col, '') AS column_name",
            "coalesce(narrowest, 'string') AS inferred_type",
            "zeroifnull(value_count) AS value_count",
        )
    )


def _json_lines(lines: DataFrame, **parsers) -> DataFrame:
    """Parse non-empty lines as JSON, adding one column per parser from the JSON key of the same name."""
    df = _with_column_once(
        lines.filter("line != ''"), json_object(col("line"), list(parsers)), "_object"
    )
    return df.withColumns(
        {key: parse(col("_object")[key]) for key, parse in parsers.items()}
    ).drop("_object")


def _with_completeness_status(
    requests: DataFrame, required_cols: Sequence[str]
) -> DataFrame:
    return requests.withColumn(
        "status", when(_any_null(required_cols), "rejected").otherwise(OK)
    )


def parse_edge_requests(lines: DataFrame) -> DataFrame:
    """Parse and validate requests for a new connection. Ids may be quoted or unquoted."""
    return _with_completeness_status(
        _json_lines(lines, user_a=json_id, user_b=json_id), ["user_a", "user_b"]
    )


def parse_engagement_requests(lines: DataFrame) -> DataFrame:
    """Parse and validate impression and click log requests. Arm and type may be any string up to `MAX_LABEL_LENGTH`."""

    def parse_label(value: Column) -> Column:
        text = json_string(value)
        return when(length(text) <= MAX_LABEL_LENGTH, text)

    parsers = dict(
        user_id=json_id,
        recommended_user_id=json_id,
        experiment_variant=parse_label,
        interaction_type=parse_label,
    )
    return _with_completeness_status(_json_lines(lines, **parsers), list(parsers))


def parse_edge_events(
    lines: DataFrame, **extra_parsers: Callable[[Column], Column]
) -> DataFrame:
    """Parse `user_a` and `user_b` from events. Each is null unless it is an unquoted int64 in a single JSON object."""
    return _json_lines(lines, user_a=json_integer, user_b=json_integer, **extra_parsers)


def effective_weights(weight_files: DataFrame) -> DataFrame:
    """Parse the weights of each release and arm, falling back to the defaults for missing or non-numeric values."""
    arms = f"stack(2, '{CONTROL}', control_json, '{TREATMENT}', treatment_json) AS (experiment_variant, text)"
    files = _with_column_once(
        weight_files.selectExpr("release_id", arms),
        json_object(col("text"), Weights._fields),
        "given",
    )
    status = (
        when(isnull("text"), "missing").when(isnull("given"), "malformed").otherwise(OK)
    )
    weights = (
        coalesce(json_number(col("given")[name]), lit(default)).alias(name)
        for name, default in Weights()._asdict().items()
    )
    return files.select(
        "release_id", "experiment_variant", status.alias("status"), *weights
    )
