"""CSV readers and writers for extracts exchanged between systems and for manually maintained files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from bidtrail.sources.schemas import SCHEMAS

# UTF-8 with a header and quotes escaped by doubling. By default Spark trims values and drops NUL next to a quote.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_EXPORT_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n", "nullValue": r"\N"}
# ISO 8601 with microseconds, which Spark parses fastest when the reader specifies no format.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_csv(df: DataFrame, path: str) -> None:
    r"""Write ``df`` to a new folder of CSV files that round-trip losslessly through ``load_csv``.

    Nulls are written as ``\N``. Strings that look like the null marker are escaped with an extra backslash.
    """
    escaped_df = _replace_in_string_columns(df, r"\A(\\+N)\z", r"\\$1")
    escaped_df.write.options(**_CSV_EXPORT_OPTIONS).csv(
        path, quoteAll=True, timestampFormat=_TIMESTAMP_FORMAT
    )


def load_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export with an explicit schema. A header mismatch or malformed row fails the job."""
    reader = spark.read.schema(schema).options(**_CSV_EXPORT_OPTIONS)
    df = reader.csv(path, multiLine=True, mode="FAILFAST", enforceSchema=False)
    return _replace_in_string_columns(df, r"\A\\(\\+N)\z", "$1")


def read_house_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the spreadsheet export that lists the auction houses.

    The header is edited manually, so columns are mapped by position. Empty fields are read as null.
    """
    # Spark can auto-detect the line separator, but then it also normalizes line breaks inside quoted values.
    header = spark.read.text(path, lineSep="\n").first()
    line_separator = "\r\n" if header and header.value.endswith("\r") else "\n"
    reader = spark.read.schema(SCHEMAS["houses"]).options(**_CSV_OPTIONS)
    return reader.csv(
        path, multiLine=True, lineSep=line_separator, nullValue="", mode="FAILFAST"
    )


def read_text_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually prepared CSV of prices and fees per lot, keeping the monetary columns as raw strings."""
    schema = "lot_id BIGINT, hammer_price STRING, opening_price STRING, buyers_premium STRING, commission STRING"
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .csv(path, mode="FAILFAST", enforceSchema=False)
    )


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: F.regexp_replace(name, pattern, replacement) for name in string_columns}
    )
