"""Jobs that run each corpus operator with its standard settings over a full table in a source directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``pages`` (page_id,
url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.columns import create_literal_df
from bidtrail.llm.decontamination import find_contamination
from bidtrail.llm.jaccard import cluster_near_duplicates
from bidtrail.llm.language import identify_languages, train_language_model
from bidtrail.llm.mixing import MixConfig, plan_mix, word_count
from bidtrail.llm.secret_scan import find_secrets
from bidtrail.llm.token_files import read_token_files, write_token_files
from bidtrail.llm.top_k import quantize, top_k
from bidtrail.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from bidtrail.llm.warc import read_warc, write_warc
from bidtrail.sources.scratch import materialize, new_scratch_path

STANDARD_MIX = MixConfig(weights=(5, 2, 1), share=1.0, max_repeats=3.0)

# Standard URL rules as (host, path, verdict).
STANDARD_URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the source directory."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's predicted language and score, with 20% of the documents ``held_out`` from training.

    Documents without an id are excluded from training and have a null ``held_out``.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, source, "documents").withColumn("held_out", is_held_out)
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count ``taken`` from each document by the standard mix, with its source's size and target."""
    docs = read_table(spark, source, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    plan = plan_mix(doc_sizes, STANDARD_MIX, F.col("size"))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    fixed_pattern_kinds = ("assign", "access", "hex")
    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in fixed_pattern_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*fixed_pattern_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top five neighbors by inner product for each id divisible by 50, with vectors quantized to 1/256."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def archived_pages(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to the new directory ``destination`` and read back the record metadata."""
    output_dir = destination or new_scratch_path(spark, "archives")
    write_warc(read_table(spark, source, "pages"), output_dir)
    records = read_warc(spark, output_dir, with_payload=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the matching benchmark items."""
    docs_with_hits = find_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    return docs_with_hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's cluster and link count, linking documents with word 5-gram Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_table(spark, source, "documents"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's host, path, matching standard rule and verdict. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, STANDARD_URL_RULES, "host string, path string, verdict string"
    )
    index = build_rule_index(rules, new_scratch_path(spark, "url-rules"))
    return apply_url_rules(read_table(spark, source, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_offsets(
    spark: SparkSession, source: str, destination: str | None = None
) -> DataFrame:
    """Write all documents as token files to the new directory ``destination`` and read back their metadata."""
    return store_tokens(read_table(spark, source, "documents"), destination)


def store_tokens(
    docs: DataFrame, destination: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write ``docs`` with the standard word-level tokenizer; return each document's offset, length and checksum.

    The tokenizer is loaded from ``tokenizer_folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    tokenizer_folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_folder:
        raise ValueError(
            "pass tokenizer_folder, or set TOKENIZER_DIR to the folder of word_bpe_49k.json"
        )
    output_dir = destination or new_scratch_path(spark, "tokens")
    write_token_files(
        docs,
        output_dir,
        f"{tokenizer_folder}/word_bpe_49k.json",
        end_id=1,
        by_word=True,
    )
    return read_token_files(spark, output_dir, with_ids=False)
