"""Batch and streaming readers for the Parquet source tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from bidtrail.sources.schemas import SCHEMAS

# Path to the folder of Parquet source tables, or a mapping of table name to DataFrame.
Source = str | Mapping[str, DataFrame]
# Hidden metadata column with the modification time of a row's source file. Filtering on it prunes whole files.
MODIFICATION_TIME_COLUMN = "_metadata.file_modification_time"


def get_source_tables(spark: SparkSession, source: Source) -> Mapping[str, DataFrame]:
    """Resolve ``source`` to a mapping of table name to DataFrame."""
    return source if isinstance(source, Mapping) else SourceTables(spark, source)


class SourceTables(Mapping[str, DataFrame]):
    """Source tables stored in one folder as ``<name>.parquet``, each a single file or a folder of files.

    For streaming reads, ``files_per_batch`` limits the number of files per micro-batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ) -> None:
        self.spark = spark
        # Escape special characters, because Spark treats every path as a glob.
        self._folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(folder).rstrip("/"))
        self.files_per_batch = files_per_batch

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self._folder}/{name}.parquet"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def files(self, name: str) -> DataFrame:
        """List the ``path``, ``length`` and ``modified`` time of the table's files without opening them."""
        files_df = self.spark.read.format("binaryFile").load(
            f"{self._folder}/{name}.parquet"
        )
        return files_df.selectExpr("path", "length", "modificationTime AS modified")

    def stream(self, name: str) -> DataFrame:
        """Read the table as a file stream, in order of file arrival."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source treats a plain path as a folder; a brace glob also matches a single file.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")
