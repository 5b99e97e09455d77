"""Helpers for small literal DataFrames and temporary columns that do not collide with the caller's columns."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidtrail.operators.keyed import lookup_join


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Embed a few rows in the query plan, avoiding the Python workers ``createDataFrame`` starts to deserialize them."""
    field_names = StructType.fromDDL(schema).names
    rows_json = F.lit(json.dumps([dict(zip(field_names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a name that is not a substring of any column name in ``df``."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, replacing any existing column of the same name."""
    temp_col = make_unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def with_lookup_struct(
    df: DataFrame, output_col: str, key: Column, table: DataFrame, table_key: str
) -> DataFrame:
    """Add the single row of ``table`` matching ``key`` as the struct ``output_col``. Keys may be skewed or null."""
    join_key = make_unique_column_name(df, "key")
    lookup_df = table.select(
        F.col(table_key).alias(join_key), F.struct("*").alias(output_col)
    )
    return lookup_join(
        df.withColumn(join_key, key), lookup_df, [join_key], nulls_match=True
    ).drop(join_key)
