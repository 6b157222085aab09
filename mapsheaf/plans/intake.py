"""Jobs that validate delivered shapefile sets before ingestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat,
    count,
    isnan,
    length,
    lit,
    lpad,
    posexplode,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from mapsheaf import runtime
from mapsheaf.model import BBOX_COLUMNS
from mapsheaf.plans.inputs import resolve_output_folder, table
from mapsheaf.sources import deliveries, shp
from mapsheaf.sources.deliveries import SET_KEY, STATUS_VALID
from mapsheaf.sources.packed import write_files
from mapsheaf.sources.tables import StoredTable

__all__ = ["delivery_validation", "shx_index_rebuild", "header_box_audit"]


def delivery_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each delivered shapefile set and return its status.

    Files from valid sets are written to ``accepted/delivery=<id>/``, where the shape data source can read them.
    Files from all other sets, including those with null content, go to the ``quarantine`` table with their status.
    """
    folder = resolve_output_folder(spark, output, "intake")
    files_df = table(spark, data_dir, "delivery_files")
    validated_df = deliveries.check_sets(deliveries.pair_files(files_df))
    report_df, counts = runtime.checkpoint_with(
        validated_df.select(
            *SET_KEY, "status", "n_records", "n_deleted", "n_null_shapes"
        ),
        sets=count("*"),
    )

    keyed_files_df = files_df.withColumn(
        "stem", regexp_replace("file_name", r"\.[^.]*\z", "")
    )
    file_status_df = keyed_files_df.join(
        runtime.broadcast_if_small(
            report_df.select(*SET_KEY, "status"), counts["sets"]
        ),
        SET_KEY,
    )
    accepted_df, rejected_df = (
        file_status_df.where(condition).dropDuplicates(["delivery_id", "file_name"])
        for condition in (col("status") == STATUS_VALID, col("status") != STATUS_VALID)
    )
    write_files(
        accepted_df.select(
            _build_delivery_path(col("file_name")), "file_bytes"
        ).dropna(),
        f"{folder}/accepted",
    )
    StoredTable(spark, f"{folder}/quarantine").replace(rejected_df)
    return report_df


def shx_index_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild each valid set's .shx from its .shp, and return the entries with the status of the old index."""
    files_df = table(spark, data_dir, "delivery_files")
    valid_sets_df = deliveries.sound(
        deliveries.check_sets(
            deliveries.pair_files(files_df, endings=("dbf", "shp", "shx"))
        )
    )
    records = col("records")
    entries = col("entries")
    old_index = col("shx")
    hex_entries = transform(
        records,
        lambda record: concat(
            _int32_to_hex(record["offset_words"]), _int32_to_hex(record["length_words"])
        ),
    )
    # The .shx header matches the .shp header, except for the file length in bytes 25 to 28.
    file_length = unhex(_int32_to_hex((length(entries) + shp.HEADER_BYTES) / 2))
    new_index = concat(
        substring("shp", 1, 24), file_length, substring("shp", 29, 72), entries
    )
    entries_match = substr(old_index, lit(shp.HEADER_BYTES + 1)) == entries
    rebuilt_df = runtime.checkpoint(
        deliveries.with_record_index(valid_sets_df)
        .withColumn("entries", unhex(array_join(hex_entries, "")))
        .select(
            *SET_KEY,
            transform(records, lambda record: record.dropFields(*BBOX_COLUMNS)).alias(
                "records"
            ),
            new_index.alias("index"),
            when(old_index.isNull(), "missing")
            .when(entries_match, "right")
            .otherwise("stale")
            .alias("old_index"),
        )
    )
    index_files_df = rebuilt_df.select(
        _build_delivery_path(concat("stem", lit(".shx"))), "index"
    )
    write_files(index_files_df, resolve_output_folder(spark, output, "indexes"))
    return rebuilt_df.select(*SET_KEY, posexplode(records), "old_index").select(
        *SET_KEY, (col("pos") + 1).cast("bigint").alias("rec"), "col.*", "old_index"
    )


def header_box_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each valid set's header bounding box covers its vertices, since other tools use it to skip files."""
    valid_sets_df = deliveries.sound(
        deliveries.check_sets(
            deliveries.pair_files(table(spark, data_dir, "delivery_files"))
        )
    )
    records = col("records")
    header_bbox = col("stated_box")

    def is_outside(record: Column) -> Column:
        is_inside = lit(True)
        for bound in BBOX_COLUMNS:
            is_inside &= record[bound].between(
                header_bbox[f"{bound[0]}_min"], header_bbox[f"{bound[0]}_max"]
            ) & ~isnan(header_bbox[bound])
        return record["x_min"].isNotNull() & ~is_inside

    extents_df = deliveries.with_record_index(valid_sets_df).select(
        *SET_KEY,
        *(
            (array_min if bound.endswith("min") else array_max)(records[bound]).alias(
                bound
            )
            for bound in BBOX_COLUMNS
        ),
        size(F.filter(records, is_outside)).cast("bigint").alias("n_outside"),
        header_bbox,
    )
    bbox_status = (
        when(col("x_min").isNull(), "empty")
        .when(struct(*BBOX_COLUMNS) == header_bbox, "exact")
        .when(col("n_outside") == 0, "loose")
        .otherwise("wrong")
    )
    return extents_df.select(
        *SET_KEY, *BBOX_COLUMNS, bbox_status.alias("verdict"), "n_outside"
    )


def _build_delivery_path(file_name: Column) -> Column:
    """Build ``delivery=<id>/<file_name>``. Uploaded names are untrusted, so escape slashes to prevent path traversal."""
    safe_name = replace(file_name, lit("/"), lit("%2F"))
    return concat(
        lit("delivery="), col("delivery_id").cast("string"), lit("/"), safe_name
    )


def _int32_to_hex(value: Column) -> Column:
    """Encode a 32-bit integer as a big-endian hexadecimal string."""
    return lpad(F.hex(value.cast("bigint")), 8, "0")
