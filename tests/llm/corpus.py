"""Synthetic texts and small tables for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidtrail.sources.scratch import new_scratch_path
from tests.comparison import assert_same_rows

TEXTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "x",
    "Ünï 😀 İstanbul ΟΔΟΣ",
    "nul\x00byte\x1fand\xa0space",
    "a " * 30_000,
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ren tu sha vo del pri an"
) -> str:
    """Generate a text of ``n_words`` random words built from the given syllables."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def write_table(table_dir: Path, schema: str, rows: Sequence[tuple]) -> None:
    """Write the rows as two Parquet files."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table_dir.mkdir(parents=True)
    for file_index in range(2):
        records = [dict(zip(arrow_schema.names, row)) for row in rows[file_index::2]]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            table_dir / f"{file_index}.parquet",
        )


def table(
    spark: SparkSession, schema: str, rows: Sequence[tuple], conflicting_cols: str = ""
) -> DataFrame:
    """Create a Parquet-backed DataFrame, adding any ``conflicting_cols`` as constants along with a dotted-name column."""
    path = new_scratch_path(spark, "table")
    write_table(Path(path.removeprefix("file:")), schema, rows)
    extra_cols = [*conflicting_cols.split(), "a.b"] if conflicting_cols else []
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select("*", *[F.lit("extra").alias(name) for name in extra_cols])
    )


def read_supplied_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a supplied table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that columns and rows match the result of a DuckDB query over the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
