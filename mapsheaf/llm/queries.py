"""Queries that run each operator with production parameters on a directory of Parquet tables.

Each query returns a report, summarizing large outputs as digests. The input tables are ``documents`` (doc_id, text),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from mapsheaf import runtime
from mapsheaf.llm import (
    decontamination,
    documents,
    language_model,
    packing,
    quality,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    warc,
)

TOXICITY_THRESHOLD = 0.3
N_SHARDS = 24
# Bytes that a shard stores per document in addition to its text.
RECORD_OVERHEAD_BYTES = 8
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

_SMALL_TABLE_BYTES = 64 << 20


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a text table, repartitioning it if it is a single small file that would otherwise run as one task."""
    df = table(spark, data_dir, name)
    is_small = df.metadataColumn("_metadata")["file_size"] < _SMALL_TABLE_BYTES
    if len(df.inputFiles()) == 1 and not df.where(is_small).isEmpty():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return language_model.score(corpus(spark, data_dir), order=3, backoff=0.4)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    docs = corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, table(spark, data_dir, "labels").where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC files in a new directory, deduplicating payloads, and return the records read back."""
    output_dir = output or runtime.new_temp_folder(spark, "warc")
    warc.write_archives(
        corpus(spark, data_dir, "pages"), output_dir, min_revisit_bytes=0
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, output_dir, payloads=False)
    )
    refers_to = col("original_page_id").alias("refers_to")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest for known patterns, and the spans of all detections."""
    docs = corpus(spark, data_dir)
    secrets_df = secret_scan.find_secrets(
        docs, secret_scan.train(secret_scan.build_training_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]
    return secrets_df.select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, its slot within that shard, and its shard after adding one more shard."""
    doc_sizes = table(spark, data_dir, "documents").select(
        documents.doc_id(),
        (length(documents.utf8_bytes()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(documents.utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = sharding.with_slot(sharding.with_shard(doc_sizes, N_SHARDS))
    return sharding.with_shard(assignments, N_SHARDS + 1, name="grown_shard")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50+ words and report each document's removed word count and a digest of the rest."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        corpus(spark, data_dir), window=50
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark and a digest of the matched item IDs."""
    contamination = decontamination.find_contamination(
        corpus(spark, data_dir), table(spark, data_dir, "benchmark"), window=10
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it fails a base rule, and whether it passes all rules."""
    docs = corpus(spark, data_dir)
    report = quality.report(docs, quality.order_rules_by_cost(docs))
    return report.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.first_failed_rule(quality.BASE_RULES, report)
        .isNotNull()
        .alias("base_failed"),
        isnull("rejected_by").alias("kept"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum doc_id in its connected component (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicates(
        corpus(spark, data_dir), shingle=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token IDs."""
    return packing.pack(
        tokenize_with_checksums(corpus(spark, data_dir), tokenizer_dir).drop("ids"),
        SEQUENCE_TOKENS,
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces to pack, adding ``ids_crc32``. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    pieces = packing.tokenize_and_split(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))
