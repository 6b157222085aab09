"""Incrementally convert a shapefile archive into one Parquet table per layer."""

from __future__ import annotations

import uuid
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit

from mapsheaf import runtime
from mapsheaf.functions.names import extract_partition_value
from mapsheaf.model import DELETED, FILE, RECORD
from mapsheaf.sources import catalog
from mapsheaf.sources.layers import read_catalog_layers
from mapsheaf.sources.listing import Paths
from mapsheaf.sources.schema import NO_SETS_MESSAGE, rename_conflicting_columns
from mapsheaf.sources.tables import StoredTable


def convert_archive(
    spark: SparkSession, archive: Paths, target: str, folder_key: str
) -> dict[str, StoredTable]:
    """Append the shapefile sets not yet in ``target`` to their layer tables, and return the tables by layer.

    Each table has its layer's merged fields with their metadata, the geometry, file_path and rec, and is
    partitioned by the integer value of the archive's ``<folder_key>=`` directories. A run first records
    its pending sets in the ledger; they count as converted once their layer's table has committed that
    run. Each set is therefore converted exactly once, even if a run is interrupted.
    """
    headers, metrics = runtime.checkpoint_with(
        catalog.with_headers(catalog.find_sets(spark, archive)),
        layers=collect_set("own_layer"),
    )
    if not metrics["layers"]:
        raise FileNotFoundError(NO_SETS_MESSAGE)
    tables = {
        layer: get_layer_table(spark, target, layer, folder_key)
        for layer in metrics["layers"]
    }
    ledger = StoredTable(spark, f"{target}/ledger")
    pending = _find_unconverted_sets(headers, ledger, tables)
    record_counts = dict(pending.groupBy("own_layer").agg(F.sum("n_records")).collect())
    if record_counts:
        run_id = uuid.uuid4().hex
        ledger.append(
            pending.select(
                "file_path", "own_layer", "n_records", lit(run_id).alias("run")
            ),
            run_id,
        )
        records = read_catalog_layers(
            headers, pending, provenance=True, includeDeleted=True, mixedGeometry=True
        )
        runtime.run_concurrently(
            spark,
            (
                partial(
                    _append_records,
                    records[layer],
                    count,
                    tables[layer],
                    folder_key,
                    run_id,
                )
                for layer, count in record_counts.items()
            ),
        )
    return tables


def get_layer_table(
    spark: SparkSession, target: str, layer: str, partition_by: str
) -> StoredTable:
    """Return the table for ``layer`` under ``target``."""
    return StoredTable(spark, f"{target}/layer-{quote(layer, safe='')}", [partition_by])


def _find_unconverted_sets(
    headers: DataFrame, ledger: StoredTable, tables: dict[str, StoredTable]
) -> DataFrame:
    committed = [
        (layer, run_id) for layer, table in tables.items() for run_id in table.labels()
    ]
    if not committed:
        return headers
    runs = headers.sparkSession.createDataFrame(
        committed, "own_layer string, run string"
    )
    converted = ledger.read().join(runs, ["own_layer", "run"], "left_semi")
    return runtime.checkpoint(
        headers.join(converted, "file_path", "left_anti").repartitionByRange(
            "file_path"
        )
    )


def _append_records(
    records: DataFrame, n_stated: int, table: StoredTable, folder_key: str, run: str
) -> None:
    observation = Observation()
    features = (
        rename_conflicting_columns(records, ["file_path", "rec", folder_key])
        .observe(observation, count_if(DELETED).alias("n"))
        .where(~col(DELETED))
        .drop(DELETED)
        .withColumn(folder_key, extract_partition_value(col(FILE), folder_key))
        .withColumnsRenamed({FILE: "file_path", RECORD: "rec"})
    )

    def reconcile_counts(stored: DataFrame) -> None:
        n_stored = stored.count()
        n_deleted = observation.get["n"]
        if n_stored + n_deleted != n_stated:
            raise RuntimeError(
                f"Headers state {n_stated} records, but {n_stored} are stored and {n_deleted} deleted"
            )

    table.append(features, run, reconcile_counts)
