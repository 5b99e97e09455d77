"""Expose warehouse tables under stable names as views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_or_replace_view(
    spark: SparkSession,
    database: str,
    location: str,
    name: str,
    description: str,
    schema: StructType,
    folders: Sequence[str],
) -> None:
    """Create or update a view over the Parquet ``folders``, or an empty view with ``schema`` if there are none.

    The database is created at ``location`` if it does not exist.
    """
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    union_query = " UNION ALL ".join(
        f"SELECT * FROM parquet.{_quote_identifier(folder)}" for folder in folders
    )
    null_columns = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
        for field in schema
    )
    query = union_query or f"SELECT {null_columns} WHERE false"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )
    if spark.catalog.tableExists(view):
        # Replacing a view drops it first, so a concurrent reader could fail to resolve it.
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {view} COMMENT {_quote_literal(description)} AS {query}"
        )


def read_view(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return the current contents of a view."""
    return spark.table(f"{_quote_identifier(database)}.{_quote_identifier(name)}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
