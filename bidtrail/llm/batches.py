"""Run vectorised Python inside Spark tasks on size-limited chunks."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from io import BytesIO
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.arrays import iter_bounded_slices
from bidtrail.sources.files import Folder
from bidtrail.sources.scratch import new_scratch_path

CHUNK_BYTES = 1 << 20
# Every row counts as at least this many bytes, which also caps the number of rows per chunk.
_MIN_ROW_BYTES = 1 << 10
_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4000000"
_CODE_ARCHIVE_NAME = "bidtrail-code.zip"


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and limit the Arrow batch size.

    By default a batch holds up to 64 MB of text, and the JVM and the Python worker each keep several off-heap
    copies of it. A limit already set on the session is left unchanged.
    """
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, _BATCH_BYTES)
    package_path = Path(__file__).parents[1]
    # If the package is not a directory, it was imported from an archive that spark-submit has already shipped.
    if not package_path.is_dir() or any(
        file.endswith(f"/{_CODE_ARCHIVE_NAME}") for file in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(package_path.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(package_path.parent))
    staging_dir = new_scratch_path(spark, "code")
    Folder(spark, staging_dir).create_bytes(_CODE_ARCHIVE_NAME, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{staging_dir}/{_CODE_ARCHIVE_NAME}")


def sanitize_utf8(text_col: str) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def iter_text_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts totalling at most ``chunk_bytes``. An oversized text gets its own slice."""
    return iter_bounded_slices(
        np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES), chunk_bytes
    )


def map_texts(
    spark: SparkSession,
    text_col: str,
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to ``text_col`` in chunks using an Arrow UDF. Only that column is sent to Python."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_text_slices(texts, chunk_bytes):
                yield func(texts[chunk].cast(pa.string()))

    prepare_workers(spark)
    return F.arrow_udf(process_chunks, return_type)(sanitize_utf8(text_col))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this package importable on the executors."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)
