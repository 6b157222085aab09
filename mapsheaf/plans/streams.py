"""Streaming jobs. Each processes all available input, stops, and returns its stored output.

Late data is always included, so no job drops rows by watermark. Each micro-batch appends only its own
partial result to a table, under a label that makes the write idempotent, and the table merges the
partial results. Rerunning a job with the same ``output`` resumes from its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    date_from_unix_date,
    get,
    least,
    lit,
    pmod,
    struct,
    substring_index,
    unix_micros,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions import geometry, names
from mapsheaf.model import FILE, GEOMETRY, RECORD, SET_NAME
from mapsheaf.operators.ranking import last_per_key
from mapsheaf.plans import inputs, updates
from mapsheaf.plans.inputs import (
    PLACES,
    POINTS_OF_INTEREST,
    ROAD_CHANGES,
    ROAD_RULES,
    ROADS,
    resolve_output_folder,
)
from mapsheaf.sources import deliveries, storage
from mapsheaf.sources.datasource import register
from mapsheaf.sources.deliveries import SET_KEY
from mapsheaf.sources.layers import read_layer
from mapsheaf.sources.options import FORMAT_NAME
from mapsheaf.sources.tables import StoredTable
from mapsheaf.streaming.copies import deduplicate_within_batches
from mapsheaf.streaming.feeds import (
    run_available_now,
    run_foreach_batch,
    read_table_stream,
    read_layer_stream,
)
from mapsheaf.streaming.pairing import PAIRING_SETTINGS, stream_ready_sets

__all__ = [
    "stream_archive_watch",
    "stream_layer_mirror",
    "stream_delivery_ingest",
    "stream_road_upsert",
    "stream_overdue_sets",
    "stream_survey_counts",
    "stream_layer_write",
]

# Split a backlog into at least this many micro-batches, so that an interruption loses only part of the work.
BACKLOG_BATCHES = 3

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 24 * 3600 * _MICROS_PER_SECOND


def stream_archive_watch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals of the traffic rules arriving in the archive directory, by region and rule."""
    return watch_road_rules(
        spark,
        inputs.restore_archive_folder(spark, data_dir),
        resolve_output_folder(spark, output, "rule-totals"),
    )


def watch_road_rules(
    spark: SparkSession, archive_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally add new rule sets under ``archive_dir`` to the totals stored in ``output_dir``."""
    schema = f"{FILE} string, {ROAD_RULES.schema('RULE', 'AMOUNT')}"

    def aggregate_per_set(rules: DataFrame) -> DataFrame:
        return rules.groupBy(FILE, "RULE").agg(
            names.extract_partition_value(col(FILE), "region").alias("region"),
            count("*").alias("n_rules"),
            lit(1).alias("n_sets"),
            F.max("AMOUNT").alias("max_amount"),
        )

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        return partial_totals.groupBy("region", "RULE").agg(
            F.sum("n_rules").alias("n_rules"),
            F.sum("n_sets").alias("n_sets"),
            F.max("max_amount").alias("max_amount"),
        )

    rules_stream = read_layer_stream(
        spark,
        archive_dir,
        ROAD_RULES.name,
        schema,
        f"{output_dir}/ledger",
        BACKLOG_BATCHES,
    )
    totals_table = StoredTable(spark, f"{output_dir}/totals", fold=merge_totals)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        totals_table.append(merge_totals(aggregate_per_set(batch)), batch_label)

    run_foreach_batch(
        rules_stream, f"{output_dir}/checkpoint", write_batch, until_idle=True
    )
    return (
        totals_table.read()
        if totals_table.labels()
        else merge_totals(aggregate_per_set(spark.createDataFrame([], schema)))
    )


def stream_layer_mirror(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally replicate roads, including geometry, to a stored table as files are added to the archive."""
    output_dir = resolve_output_folder(spark, output, "road-mirror")
    archive_dir = inputs.restore_archive_folder(spark, data_dir)
    provenance_ddl = f"{FILE} string, {RECORD} bigint, region int, edition string"
    schema = f"{provenance_ddl}, {ROADS.schema('LINK_ID', 'NAME', 'CLASS')}, SURFACE string, {ROADS.schema(GEOMETRY)}"
    roads = inputs.rename_source_columns(
        read_layer_stream(
            spark,
            archive_dir,
            ROADS.name,
            schema,
            f"{output_dir}/ledger",
            BACKLOG_BATCHES,
        )
    )
    mirror_table = StoredTable(spark, f"{output_dir}/roads")
    run_foreach_batch(
        roads, f"{output_dir}/checkpoint", mirror_table.append, until_idle=True
    )
    return (
        mirror_table.read()
        if mirror_table.labels()
        else spark.createDataFrame([], roads.schema)
    )


def stream_delivery_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append the points of interest of each delivered set once both of its files arrive and pass validation."""
    output_dir = resolve_output_folder(spark, output, "point-ingest")
    points_table = StoredTable(spark, f"{output_dir}/points")
    quarantine_table = StoredTable(spark, f"{output_dir}/unsound_sets")

    def write_batch(ready_sets: DataFrame, batch_label: str) -> None:
        checked_sets = runtime.checkpoint(deliveries.check_sets(ready_sets))
        features = deliveries.read_features(
            deliveries.sound(checked_sets),
            POINTS_OF_INTEREST.schema(),
            [*SET_KEY, "ready_at"],
        )
        _append_all(
            {
                points_table: features,
                quarantine_table: deliveries.get_invalid_sets(checked_sets),
            },
            batch_label,
        )

    files = _read_input_stream(spark, data_dir, "delivery_files", output_dir)
    with runtime.defaults(spark, PAIRING_SETTINGS):
        run_foreach_batch(
            stream_ready_sets(files, POINTS_OF_INTEREST.name),
            f"{output_dir}/checkpoint",
            write_batch,
        )
    output_schema = f"delivery_id bigint, stem string, rec bigint, ready_at timestamp, {POINTS_OF_INTEREST.schema()}"
    return names.conform_to_schema(points_table.read(), output_schema)


def stream_road_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert road edits and return the latest state of each edited link by issue time, including deleted links."""
    output_dir = resolve_output_folder(spark, output, "road-states")
    value_columns = ["NAME", "CLASS", "SPEED", GEOMETRY]

    def get_latest_edits(edits: DataFrame) -> DataFrame:
        latest = last_per_key(
            edits,
            ["LINK_ID"],
            struct(*updates.EDIT_ORDER),
            F.sum("n_edits").alias("total"),
        )
        return latest.withColumn("n_edits", col("total")).drop("total")

    links_table = StoredTable(spark, f"{output_dir}/links", fold=get_latest_edits)
    invalid_sets_table = StoredTable(spark, f"{output_dir}/unsound_sets")
    invalid_edits_table = StoredTable(spark, f"{output_dir}/unusable_edits")

    def write_batch(ready_sets: DataFrame, batch_label: str) -> None:
        checked_sets = runtime.checkpoint(deliveries.check_sets(ready_sets))
        records = runtime.checkpoint(
            updates.read_change_records(checked_sets, "LINK_ID", "EDIT", *value_columns)
        )
        edits = get_latest_edits(
            records.where(updates.is_valid_edit()).withColumn("n_edits", lit(1))
        )
        _append_all(
            {
                links_table: edits,
                invalid_sets_table: deliveries.get_invalid_sets(checked_sets),
                invalid_edits_table: records.where(~updates.is_valid_edit()),
            },
            batch_label,
        )

    files = _read_input_stream(spark, data_dir, "delivery_files", output_dir)
    with runtime.defaults(spark, PAIRING_SETTINGS):
        run_foreach_batch(
            stream_ready_sets(files, ROAD_CHANGES.name),
            f"{output_dir}/checkpoint",
            write_batch,
        )
    is_removed = col("EDIT") == updates.REMOVAL
    current_values = [
        when(~is_removed, col(name)).alias(name) for name in value_columns
    ]
    return links_table.read().select(
        "LINK_ID",
        is_removed.alias("is_removed"),
        "delivery_id",
        "issued_at",
        *current_values,
        "n_edits",
    )


def stream_overdue_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return alerts for delivered sets whose second file is missing or arrived more than a day after the first."""
    output_dir = resolve_output_folder(spark, output, "overdue-sets")
    dbf_at, shp_at = col("dbf_at"), col("shp_at")
    wait_micros = F.abs(unix_micros(dbf_at) - unix_micros(shp_at))

    def merge_arrivals(arrivals: DataFrame) -> DataFrame:
        status = (
            when(wait_micros.isNull(), "unfinished")
            .when(wait_micros > _MICROS_PER_DAY, "late")
            .otherwise("on_time")
        )
        return (
            arrivals.groupBy(*SET_KEY)
            .agg(F.min(dbf_at).alias("dbf_at"), F.min(shp_at).alias("shp_at"))
            .withColumn("status", status)
        )

    files = deliveries.filter_delivery_files(
        _read_input_stream(spark, data_dir, "delivery_files", output_dir),
        ("dbf", "shp"),
    )
    arrival_times = [
        when(col("ending") == extension, col("arrived_at")).alias(f"{extension}_at")
        for extension in ("dbf", "shp")
    ]
    alerts_table = StoredTable(spark, f"{output_dir}/alerts", fold=merge_arrivals)
    run_foreach_batch(
        files.select(*SET_KEY, *arrival_times),
        f"{output_dir}/checkpoint",
        lambda batch, batch_label: alerts_table.append(
            merge_arrivals(batch), batch_label
        ),
    )
    return (
        alerts_table.read()
        .where("status != 'on_time'")
        .select(
            *SET_KEY,
            "status",
            when(dbf_at.isNull() | (dbf_at > shp_at), "dbf")
            .otherwise("shp")
            .alias("awaited"),
            least(dbf_at, shp_at).alias("first_at"),
            ((wait_micros - wait_micros % _MICROS_PER_SECOND) / _MICROS_PER_SECOND)
            .cast("bigint")
            .alias("wait_seconds"),
        )
    )


def stream_survey_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate survey progress per sheet and UTC survey date, updating the totals as late records arrive."""
    output_dir = resolve_output_folder(spark, output, "daily-progress")
    group_keys = ["sheet_id", "survey_day"]
    point = when(PLACES.is_usable(), col(GEOMETRY)["point"])
    places = (
        _read_input_stream(spark, data_dir, PLACES.name, output_dir)
        .where("surveyed_at IS NOT NULL")
        .select(
            "place_id",
            "sheet_id",
            _utc_epoch_day("surveyed_at").alias("survey_day"),
            (
                unix_micros("received_at") - unix_micros("surveyed_at")
                > _MICROS_PER_DAY
            ).alias("is_late"),
            get(point, 0).alias("x"),
            get(point, 1).alias("y"),
        )
    )
    deduplicated_places = deduplicate_within_batches(
        places, ["place_id"]
    ).dropDuplicates(["place_id"])

    def merge_totals(partial_totals: DataFrame) -> DataFrame:
        agg_funcs = {
            "n_places": F.sum,
            "n_late": F.sum,
            "x_min": F.min,
            "y_min": F.min,
            "x_max": F.max,
            "y_max": F.max,
        }
        return partial_totals.groupBy(*group_keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        count_exprs = count("*").alias("n_places"), count_if("is_late").alias("n_late")
        progress_table.append(
            batch.groupBy(*group_keys).agg(
                *count_exprs, *geometry.extent(col("x"), col("y"))
            ),
            batch_label,
        )

    progress_table = StoredTable(spark, f"{output_dir}/days", fold=merge_totals)
    run_foreach_batch(deduplicated_places, f"{output_dir}/checkpoint", write_batch)
    return progress_table.read()


def stream_layer_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append a stream of places to a point layer exactly once, partitioned by UTC month of receipt."""
    output_dir = resolve_output_folder(spark, output, "received-points")
    month = substring_index(_utc_epoch_day("received_at").cast("string"), "-", 2)
    points = _read_input_stream(spark, data_dir, PLACES.name, output_dir).select(
        col("place_id").alias("PLACE_ID"),
        col("sheet_id").alias("SHEET_ID"),
        GEOMETRY,
        concat(lit("received_month="), month, lit("/part")).alias(SET_NAME),
    )
    register(spark)
    layer_path = storage.normalize(f"{output_dir}/layer")
    run_available_now(
        spark,
        points.writeStream.format(FORMAT_NAME).options(
            path=layer_path, shapeType="SURVEY"
        ),
        f"{output_dir}/checkpoint",
    )
    return read_layer(
        spark,
        layer_path,
        "SURVEY",
        schema=f"received_month string, {points.drop(SET_NAME).schema.toDDL()}",
    )


def _read_input_stream(
    spark: SparkSession, data_dir: str, table_name: str, output_dir: str
) -> DataFrame:
    path = inputs.table_path(data_dir, table_name)
    return read_table_stream(
        spark,
        path,
        inputs.TABLE_SCHEMAS[table_name],
        BACKLOG_BATCHES,
        f"{output_dir}/feed",
    )


def _append_all(dfs_by_table: dict[StoredTable, DataFrame], batch_label: str) -> None:
    spark = next(iter(dfs_by_table.values())).sparkSession
    runtime.run_concurrently(
        spark,
        (partial(table.append, df, batch_label) for table, df in dfs_by_table.items()),
    )


def _utc_epoch_day(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp, computed from the epoch so it is independent of the session time zone."""
    micros = unix_micros(timestamp_column)
    return date_from_unix_date(
        ((micros - pmod(micros, lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast("int")
    )
