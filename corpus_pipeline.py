"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and processes the full output of
the previous stage. All stages except the last preserve their input columns. Irregular rows are handled as described in
``mapsheaf.llm``, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from mapsheaf import runtime
from mapsheaf.llm import (
    decontamination,
    packing,
    quality,
    queries,
    secret_scan,
    simhash,
)
from mapsheaf.sources.tables import StoredTable


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all those with null or empty text."""
    return quality.filter_by_quality(docs, quality.order_rules_by_cost(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest doc_id per group."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter benchmark item in full."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark"), window=10
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping any documents, and recompute ``n_chars`` if the column exists."""
    redacted_df = secret_scan.redact(
        docs, secret_scan.train(secret_scan.build_training_samples(docs))
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence of up to 4,096 tokens."""
    packed_df = packing.pack(
        queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", drop_junk),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet.

    Results are written under ``output``, or by default to a new folder in the shared directory. Stages already complete
    in ``output`` are skipped, so an interrupted run can resume. Different input therefore needs a different ``output``.
    """
    output_dir = output or runtime.new_temp_folder(spark, "corpus")
    docs = queries.corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_table = StoredTable(spark, f"{output_dir}/{name}")
        if not stage_table.labels():
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs
