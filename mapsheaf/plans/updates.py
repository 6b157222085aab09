"""Incremental updates of the archive's layers from deliveries.

Deliveries are ordered by issue time rather than arrival time, so late and duplicate uploads can't
change a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions import names
from mapsheaf.model import GEOMETRY
from mapsheaf.operators.joins import skew_aware_join
from mapsheaf.operators.ranking import (
    first_per_key,
    last_per_key,
    with_running_total_and_next,
)
from mapsheaf.plans import inputs
from mapsheaf.plans.inputs import (
    POINTS_OF_INTEREST,
    ROAD_CHANGES,
    ROADS,
    resolve_output_folder,
    table,
)
from mapsheaf.plans.roads import latest_survey_order
from mapsheaf.sources import catalog, deliveries
from mapsheaf.sources.tables import StoredTable

__all__ = [
    "road_change_upsert",
    "road_version_history",
    "poi_set_replace",
    "poi_release_diff",
]

EDIT_ORDER = ["issued_at", "delivery_id", "file_name", "rec"]
UPSERT, REMOVAL = "U", "D"

_RELEASE_ORDER = ["issued_at", "delivery_id"]
_POI_VALUE_COLUMNS = ["NAME", "CATEGORY", "RATING", GEOMETRY]


def road_change_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest delivered edit of each road link to the archive and return the current links.

    The ``roads`` table keeps deleted links as tombstones, so that an older, late-arriving edit can't
    restore them. Invalid sets and invalid edits are quarantined in separate tables. The ``ledger`` table tracks
    processed files, so a later run only reads the sets that have new files.
    """
    output_dir = resolve_output_folder(spark, output, "road-updates")
    links = inputs.features(spark, data_dir, ROADS).where("LINK_ID IS NOT NULL")
    schema = f"issued_at timestamp, delivery_id bigint, file_name string, rec bigint, {ROAD_CHANGES.schema()}"
    archived = names.conform_to_schema(
        first_per_key(links, ["LINK_ID"], latest_survey_order()), schema
    )
    roads = StoredTable(spark, f"{output_dir}/roads", fold=_apply_edits)
    ledger = StoredTable(spark, f"{output_dir}/ledger")

    files = deliveries.filter_delivery_files(
        table(spark, data_dir, "delivery_files"), ("dbf", "shp"), ROAD_CHANGES.name
    )
    new_files = files.select(*deliveries.SET_KEY, "ending").distinct()
    if ledger.labels():
        new_files = new_files.join(ledger.read(), new_files.columns, "left_anti")
    _, (new_files, metrics) = runtime.run_concurrently(
        spark,
        [
            lambda: roads.replace(archived, label="archive"),
            lambda: runtime.checkpoint_with(new_files, n=count("*")),
        ],
    )
    if metrics["n"]:
        _merge_changes(
            files,
            runtime.broadcast_if_small(new_files, metrics["n"]),
            roads,
            output_dir,
        )
        ledger.append(new_files)
    current = roads.read().where(~col("EDIT").eqNullSafe(REMOVAL))
    return names.conform_to_schema(current, f"{ROADS.schema()}, delivery_id bigint")


def road_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store every delivered version of each road link with its validity period (SCD Type 2)."""
    value_columns = ["NAME", "CLASS", "SPEED", GEOMETRY]
    checked_sets = _validate_delivered_sets(spark, data_dir, ROAD_CHANGES.name)
    edits = read_change_records(checked_sets, "LINK_ID", "EDIT", *value_columns).where(
        is_valid_edit()
    )
    is_upsert = col("EDIT") == UPSERT
    ordered_edits = with_running_total_and_next(
        runtime.checkpoint(edits),
        "LINK_ID",
        EDIT_ORDER,
        is_upsert.cast("int"),
        struct("issued_at", "EDIT"),
    )
    history = StoredTable(spark, resolve_output_folder(spark, output, "road-history"))
    history.replace(
        ordered_edits.where(is_upsert).select(
            "LINK_ID",
            col("running_total").cast("int").alias("version_no"),
            col("issued_at").alias("valid_from"),
            col("next.issued_at").alias("valid_to"),
            col("next.EDIT").alias("ended_by"),
            "delivery_id",
            *value_columns,
        )
    )
    return history.read()


def poi_set_replace(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the points of interest with each redelivered set fully replaced by its latest valid delivery.

    Only the replaced sets are written. Each includes a marker row with a null record number, so
    that an empty delivery still supersedes the previous version of the set.
    """
    archived = _read_archived_points(
        spark, data_dir, _find_archived_point_sets(spark, data_dir)
    )
    schema = f"stem string, rec bigint, issued_at timestamp, delivery_id bigint, {POINTS_OF_INTEREST.schema()}"
    points = StoredTable(
        spark, resolve_output_folder(spark, output, "points"), fold=_filter_latest_sets
    )
    points.replace(names.conform_to_schema(archived, schema), label="archive")

    applied = points.read().where("rec IS NULL")
    releases = runtime.checkpoint(
        _get_latest_releases(spark, data_dir).join(
            applied, deliveries.SET_KEY, "left_anti"
        )
    )
    delivered = deliveries.read_features(
        releases, POINTS_OF_INTEREST.schema(), ["stem", *_RELEASE_ORDER]
    )
    points.append(
        names.conform_to_schema(delivered, schema).union(
            names.conform_to_schema(releases, schema)
        )
    )
    return points.read().where("rec IS NOT NULL").drop("issued_at")


def poi_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points of interest added, removed or changed by the latest valid delivery of each archived set."""
    matched_sets = runtime.checkpoint(
        _get_latest_releases(spark, data_dir).join(
            _find_archived_point_sets(spark, data_dir), "stem"
        )
    )
    join_keys = ["stem", "POI_ID", "delivery_id"]

    def deduplicate_by_id(points: DataFrame, alias: str) -> DataFrame:
        return (
            points.where("POI_ID IS NOT NULL")
            .groupBy(*join_keys)
            .agg(min_by(struct(*_POI_VALUE_COLUMNS), "rec").alias(alias))
        )

    old_df = deduplicate_by_id(
        _read_archived_points(
            spark, data_dir, matched_sets.select("file_path", *deliveries.SET_KEY)
        ),
        "old",
    )
    new_df = deduplicate_by_id(
        deliveries.read_features(
            matched_sets, POINTS_OF_INTEREST.schema(), deliveries.SET_KEY
        ),
        "new",
    )
    old, new = col("old"), col("new")
    changed_fields = concat_ws(
        ",",
        *(when(~old[name].eqNullSafe(new[name]), name) for name in _POI_VALUE_COLUMNS),
    )
    return (
        old_df.join(new_df, join_keys, "full")
        .where(~old.eqNullSafe(new))
        .select(
            *join_keys,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            when(old.isNotNull() & new.isNotNull(), changed_fields)
            .otherwise("")
            .alias("changed_fields"),
        )
    )


def read_change_records(checked_sets: DataFrame, *columns: str) -> DataFrame:
    """Read the records of the road-change sets that passed validation, including the ``EDIT_ORDER`` columns."""
    valid_sets = deliveries.sound(checked_sets).withColumn(
        "file_name", concat("stem", lit(".dbf"))
    )
    return deliveries.read_features(
        valid_sets, ROAD_CHANGES.schema(*columns), [*_RELEASE_ORDER, "file_name"]
    )


def is_valid_edit() -> Column:
    """Return whether a change record has a link ID and a supported edit type. The result is never null."""
    return (
        col("LINK_ID").isNotNull()
        & col("EDIT").isNotNull()
        & col("EDIT").isin(UPSERT, REMOVAL)
    )


def _merge_changes(
    files: DataFrame, changed_sets: DataFrame, roads: StoredTable, output_dir: str
) -> None:
    """Validate and apply the sets in ``changed_sets``. Idempotent, so it is safe to rerun after an interruption."""
    spark = files.sparkSession
    paired_files = deliveries.pair_files(
        files.join(changed_sets, deliveries.SET_KEY, "left_semi")
    )
    checked_sets = runtime.checkpoint(deliveries.check_sets(paired_files))
    records = runtime.checkpoint(read_change_records(checked_sets))

    def write_quarantine(table_name: str, rows: DataFrame) -> None:
        quarantine = StoredTable(spark, f"{output_dir}/{table_name}")
        if quarantine.labels():
            rows = rows.unionByName(
                quarantine.read().join(changed_sets, deliveries.SET_KEY, "left_anti")
            )
        quarantine.replace(rows)

    invalid_edits = records.where(~is_valid_edit()).withColumn(
        "stem", names.stem(col("file_name"))
    )
    runtime.run_concurrently(
        spark,
        [
            lambda: roads.append(_get_latest_edits(records.where(is_valid_edit()))),
            lambda: write_quarantine(
                "unsound_sets", deliveries.get_invalid_sets(checked_sets)
            ),
            lambda: write_quarantine("unusable_edits", invalid_edits),
        ],
    )


def _get_latest_edits(edits: DataFrame) -> DataFrame:
    return last_per_key(edits, ["LINK_ID"], struct(*EDIT_ORDER))


def _apply_edits(rows: DataFrame) -> DataFrame:
    """Override archived rows with each link's latest edit, without shuffling the archive if few links are edited."""
    edits = rows.where("EDIT IS NOT NULL")
    archived = rows.where("EDIT IS NULL")
    edited_ids = runtime.checkpoint_lookup_table(edits.select("LINK_ID").distinct())
    return (
        archived
        if edited_ids is None
        else archived.join(edited_ids, "LINK_ID", "left_anti").unionByName(
            _get_latest_edits(edits)
        )
    )


def _filter_latest_sets(rows: DataFrame) -> DataFrame:
    """Keep the rows of each stem's latest release, or its archived rows if it has no release."""
    latest = (
        rows.where("rec IS NULL")
        .groupBy("stem")
        .agg(max_by("delivery_id", struct(*_RELEASE_ORDER)).alias("newest"))
    )
    return (
        skew_aware_join(rows, latest, ["stem"], "left")
        .where("delivery_id <=> newest")
        .drop("newest")
    )


def _validate_delivered_sets(
    spark: SparkSession, data_dir: str, layer: str
) -> DataFrame:
    return deliveries.check_sets(
        deliveries.pair_files(table(spark, data_dir, "delivery_files"), layer)
    )


def _get_latest_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    releases = deliveries.sound(
        _validate_delivered_sets(spark, data_dir, POINTS_OF_INTEREST.name)
    )
    return last_per_key(
        releases.select("stem", *_RELEASE_ORDER, "dbf", "shp"),
        ["stem"],
        struct(*_RELEASE_ORDER),
    )


def _find_archived_point_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicographically first archive path for each stem, even if that set is empty."""
    sets = catalog.find_sets(
        spark, inputs.restore_archive_folder(spark, data_dir), POINTS_OF_INTEREST.name
    )
    return sets.groupBy(names.stem(col("file_path")).alias("stem")).agg(
        F.min("file_path").alias("file_path")
    )


def _read_archived_points(
    spark: SparkSession, data_dir: str, sets: DataFrame
) -> DataFrame:
    return inputs.features(spark, data_dir, POINTS_OF_INTEREST).join(sets, "file_path")
