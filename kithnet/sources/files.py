"""CSV and Parquet readers and writers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit, octet_length, replace
from pyspark.sql.types import StructType

# RFC 4180 with a header: quotes are escaped by doubling, whitespace is preserved, and timestamps are UTC.
_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# The reader replaces an unquoted empty field with its null marker. A non-empty marker ensures that
# a quoted empty field stays an empty string.
_NULL_MARKER = "\ufffe null \ufffe"


def read_csv_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, searching directories recursively. Without a schema, an extra pass infers the types.

    Set `multiline` if quoted fields may contain newlines. Such files aren't splittable, so use many for parallelism.
    """
    reader = spark.read.options(
        **_CSV, nullValue=_NULL_MARKER, multiLine=multiline, recursiveFileLookup=True
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def has_multiline_records(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether any CSV record spans multiple lines, detected by a line with an odd number of quotes."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return lines.agg(count_if(quote_count % 2 == 1)).first()[0] > 0


def export_csv(
    rows: DataFrame,
    path: str,
    limit: int | None = None,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Overwrite a CSV directory, optionally sorting and limiting. Without `order_by`, `limit` picks arbitrary rows."""
    if order_by:
        rows = rows.orderBy(*order_by)
    if limit is not None:
        rows = rows.limit(limit)
    rows.write.options(**_CSV).csv(path, mode="overwrite")


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet directory and read it back for use by downstream stages."""
    rows.write.parquet(path, mode="overwrite")
    return read_snapshot(rows.sparkSession, path, rows.schema)


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. An explicit schema avoids a job to infer it from the footers."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)
