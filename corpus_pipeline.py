"""Convert raw documents to token files: identify languages, deduplicate, decontaminate, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the source tables. All stages but the
last return rows of ``docs`` unchanged, including extra columns, and empty input produces empty output. The operators
in ``bidtrail.llm`` document how they handle nulls, ties and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidtrail.llm.decontamination import drop_contaminated
from bidtrail.llm.jaccard import drop_near_duplicates
from bidtrail.llm.jobs import STANDARD_MIX, read_table, store_tokens
from bidtrail.llm.language import drop_unidentified, train_language_model
from bidtrail.llm.mixing import mix, word_count
from bidtrail.sources.scratch import ScratchSpace


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents; drop texts with no letters or in an unknown language."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the standard source weights. Upsampled copies keep their ID."""
    return mix(docs, STANDARD_MIX, word_count("text"))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, destination: str | None = None
) -> DataFrame:
    """Write every row to token files and return an index of ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    return store_tokens(docs, destination)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet on shared storage for the next stage.

    Each output is deleted once the next is written, so at most two copies of the corpus are stored at a time.
    Token files are written to the new directory ``destination``. If it is omitted, they last until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchSpace()
    for name, stage in STAGES:
        stage_kwargs = {"destination": destination} if stage is write_tokens else {}
        docs = scratch.materialize(stage(spark, docs, sf_dir, **stage_kwargs), name)
        scratch.free(keep=1)
    return docs
