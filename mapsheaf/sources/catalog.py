"""DataFrames of an archive's shapefile sets and their headers, and distributed read planning.

Listing, header reading, schema merging and task packing all run on the executors. Only the distinct
field definitions and a few totals are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    col,
    concat,
    count,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, IntegerType, StringType

from mapsheaf import model, runtime
from mapsheaf.functions import names
from mapsheaf.functions.geometry import shape_code_to_family
from mapsheaf.sources import dbf, shp, storage
from mapsheaf.sources.chunks import naming
from mapsheaf.sources.listing import (
    FileSearch,
    ListingResult,
    Paths,
    ShapeSetSearch,
    ShapeSet,
    ListingTarget,
    to_path_list,
    parse_partition_values,
)
from mapsheaf.sources.options import ReadOptions
from mapsheaf.sources.scan import Scan, Split, read_headers
from mapsheaf.sources.schema import INTEGER_PARTITION_PATTERN, virtual_schema

# Minimum and maximum number of items per task.
FOLDERS_PER_TASK = (1, 1_000)
HEADERS_PER_TASK = (500, 50_000)
_ROWS_PER_BATCH = 10_000

_SET_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "file_path": pa.string(),
        "dbf_size": pa.int64(),
        "shp_size": pa.int64(),
        "has_shx": pa.bool_(),
        "has_prj": pa.bool_(),
        "has_cpg": pa.bool_(),
        "folders": pa.map_(pa.string(), pa.string()),
    }
)
_LISTING_TARGET_SCHEMA = pa.schema(
    {"path": pa.string(), "pattern": pa.string(), "crowded": pa.bool_()}
)
_FIELD_TYPE = pa.struct(
    {
        "name": pa.string(),
        "letter": pa.string(),
        "width": pa.int32(),
        "decimals": pa.int32(),
    }
)
_HEADER_SCHEMA = pa.schema(
    {
        "n_records": pa.int64(),
        "fields": pa.list_(_FIELD_TYPE),
        "shape_code": pa.int32(),
        **dict.fromkeys(model.BBOX_COLUMNS, pa.float64()),
    }
)


def find_sets(spark: SparkSession, paths: Paths, layer: str | None = None) -> DataFrame:
    """Return one row per set with its location, file sizes, sidecar flags and ``folders`` partition values."""
    search = ShapeSetSearch(
        [runtime.qualify_path(spark, path) for path in to_path_list(paths)], layer
    )
    return complete_search(spark, search, search.first_steps())


def find_files(
    spark: SparkSession, folder: str, suffix: str = "", packages: bool = False
) -> DataFrame:
    """List files of any type under a folder, with their full ``path``, relative ``file_path`` and n_bytes."""
    search = FileSearch(runtime.qualify_path(spark, folder), suffix, packages)
    path = concat(lit(f"{search.base.rstrip('/')}/"), "file_path").alias("path")
    files_df = complete_search(spark, search, search.first_steps())
    return files_df.select(path, "file_path", col("dbf_size").alias("n_bytes"))


def complete_search(
    spark: SparkSession, search: ShapeSetSearch, partial_listing: ListingResult
) -> DataFrame:
    """Return all sets of a search started on the driver, listing any remaining paths with Spark jobs."""
    runtime.ship_package(spark)
    sets = spark.createDataFrame(
        pa.Table.from_pylist(list(map(_set_to_row, partial_listing.sets)), _SET_SCHEMA)
    )
    if partial_listing.further:
        return _list_distributed(search, sets, partial_listing)
    return sets.coalesce(
        runtime.compute_task_count(spark, len(partial_listing.sets), *HEADERS_PER_TASK)
    )


def with_headers(sets: DataFrame, with_shapes: bool = True) -> DataFrame:
    """Add each set's header metadata: n_records, fields, shape_code, family and the declared bounding box."""

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shape_sets = to_shape_sets(batch)
            headers = storage.map_concurrently(
                lambda shape_set: read_headers(shape_set, with_shapes),
                shape_sets,
                shape_sets[0].location,
            )
            yield _append_header_columns(batch, headers)

    return _with_layer_and_family(
        sets.mapInArrow(add_headers, _schema_with_headers(sets))
    )


def with_integrity_check(sets: DataFrame) -> DataFrame:
    """Read each set in full and add ``damage`` (the error message) if it is corrupt, or n_features otherwise."""
    scan = Scan(virtual_schema(model.SHAPE_CODE), ReadOptions())

    def check_set(shape_set: ShapeSet) -> tuple[int | None, str | None]:
        try:
            return (
                sum(batch.num_rows for batch in scan.batches([Split(shape_set)])),
                None,
            )
        except model.CorruptFileError as error:
            return None, str(error.__cause__)

    def check_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, errors = zip(*map(check_set, to_shape_sets(batch)))
            batch_with_counts = batch.append_column(
                "n_features", pa.array(counts, pa.int64())
            )
            yield batch_with_counts.append_column(
                "damage", pa.array(errors, pa.string())
            )

    return repartition_by_size(sets).mapInArrow(
        check_batches, f"{sets.schema.toDDL()}, n_features bigint, damage string"
    )


def repartition_by_size(sets: DataFrame) -> DataFrame:
    """Repartition sets based on the estimated cost of reading them in full."""
    scan = Scan(virtual_schema(model.SHAPE_CODE), ReadOptions())
    totals = compute_set_totals(sets)
    return sets.repartition(
        max(math.ceil(scan.cost(*totals) / scan.task_bytes(*totals)), 1)
    )


def compute_set_totals(sets: DataFrame) -> list[int]:
    """Return the number of sets and the total sizes in bytes of their .dbf and .shp files."""
    return [
        total or 0
        for total in sets.agg(count("*"), F.sum("dbf_size"), F.sum("shp_size")).first()
    ]


def with_packed_headers(sets: DataFrame) -> DataFrame:
    """Like ``with_headers``, but parse each file's leading bytes from the dbf_head and shp_head columns."""
    head_columns = ["dbf_head", "shp_head"]

    def parse_headers(row: dict) -> tuple[dbf.Header, shp.Header | None]:
        with naming(row["file_path"]):
            dbf_header = dbf.read_header(
                pa.BufferReader(row["dbf_head"]), row["dbf_size"]
            )
            if row["shp_head"] is None:
                return dbf_header, None
            return dbf_header, shp.read_header(
                pa.BufferReader(row["shp_head"]), row["shp_size"]
            )

    def add_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.select(
                ["file_path", "dbf_size", "shp_size", *head_columns]
            ).to_pylist()
            yield _append_header_columns(
                batch.drop_columns(head_columns), map(parse_headers, rows)
            )

    runtime.ship_package(sets.sparkSession)
    return _with_layer_and_family(
        sets.mapInArrow(add_headers, _schema_with_headers(sets.drop(*head_columns)))
    )


def to_shape_sets(batch: pa.RecordBatch) -> list[ShapeSet]:
    """Convert a batch of ``find_sets`` rows to ``ShapeSet`` tuples."""
    return [
        ShapeSet(*row)
        for row in zip(*(batch[name].to_pylist() for name in ShapeSet._fields))
    ]


def candidate_fields() -> Column:
    """Return a set's fields in header order, followed by a geometry pseudo-field if it has a geometry family."""
    geometry_field = struct(
        lit(model.GEOMETRY).alias("name"),
        col("family").alias("letter"),
        lit(0).alias("width"),
        lit(0).alias("decimals"),
    )
    return when(col("family") == model.NO_FAMILY, col("fields")).otherwise(
        array_append("fields", geometry_field)
    )


def collect_distinct_fields(
    headers: DataFrame, group_key: Column
) -> dict[str, list[tuple[dbf.Field, str]]]:
    """Collect each group's distinct fields and the first file each appears in, as input to ``merge_schema``."""
    distinct_df = (
        headers.select(
            group_key.alias("group"), "file_path", posexplode_outer(candidate_fields())
        )
        .groupBy("group", "col")
        .agg(F.min(struct("file_path", "pos")).alias("first"))
    )
    fields_by_group = defaultdict(list)
    for group_name, field, first_seen in sorted(
        distinct_df.collect(), key=lambda row: row["first"]
    ):
        fields_by_group[group_name] += (
            [(dbf.Field(*field), first_seen.file_path)] if field else []
        )
    return dict(fields_by_group)


def infer_partition_types(sets: DataFrame) -> dict[str, DataType]:
    """Infer the ``key=value`` partition column types, outermost first: int if all values are integers, else string."""
    is_integer = col("value").isNull() | col("value").rlike(
        rf"^{INTEGER_PARTITION_PATTERN}\z"
    )
    keys_df = (
        sets.select(posexplode("folders"))
        .groupBy("key")
        .agg(F.min("pos"), bool_and(is_integer))
    )
    sorted_keys = sorted(keys_df.collect(), key=lambda row: (row[1], row[0]))
    return {
        key: IntegerType() if all_integers else StringType()
        for key, _, all_integers in sorted_keys
    }


def write_index(
    sets: DataFrame, scan: Scan, group_key: Column, folder: str | None = None
) -> str:
    """Pack the sets into tasks and write each task's splits to one file.

    Returns a folder in which ``group=<value>`` is the index of the sets with that value of ``group_key``.
    Sets with adjacent paths stay together, so a task mostly reads from one folder.
    """
    task_bytes = scan.task_bytes(*compute_set_totals(sets))

    def pack_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["group"].to_pylist(), to_shape_sets(batch))
        )
        for group_name, group_rows in groupby(rows, key=lambda row: row[0]):
            for splits in scan.pack(
                (shape_set for _, shape_set in group_rows), task_bytes
            ):
                yield pa.record_batch(
                    {"group": [group_name], "splits": [json.dumps(splits)]}
                )

    folder = folder or runtime.new_temp_folder(sets.sparkSession, "index")
    sorted_df = sets.select(
        group_key.alias("group"), *ShapeSet._fields
    ).sortWithinPartitions("group", "file_path")
    tasks_df = sorted_df.mapInArrow(pack_tasks, "group string, splits string")
    tasks_df.write.partitionBy("group").options(
        maxRecordsPerFile=1, compression="none"
    ).text(folder)
    return folder


def list_index_files(index_path: str) -> list[str]:
    """Return the paths of an index's files, each of which lists the splits of one task."""
    file_names = sorted(
        file.base_name for file in storage.entries(index_path) if file.size
    )
    return [
        f"{index_path}/{name}" for name in file_names if not name.startswith(("_", "."))
    ]


def _list_distributed(
    search: ShapeSetSearch, sets: DataFrame, partial_listing: ListingResult
) -> DataFrame:
    """List the folder tree breadth-first, one level per job, so that a large subtree is spread over all tasks."""
    spark = sets.sparkSession
    listing_schema = pa.unify_schemas([_SET_SCHEMA, _LISTING_TARGET_SCHEMA])

    def list_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        targets = (
            ListingTarget(**row) for batch in batches for row in batch.to_pylist()
        )
        rows = (
            row
            for result in storage.map_concurrently(search.look, targets, search.base)
            for row in chain(
                map(_set_to_row, result.sets),
                map(ListingTarget._asdict, result.further),
            )
        )
        for batch_rows in batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(batch_rows), listing_schema)

    targets_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [target._asdict() for target in partial_listing.further],
            _LISTING_TARGET_SCHEMA,
        )
    )
    level_dfs = [sets]
    n_targets = len(partial_listing.further)
    n_sets = len(partial_listing.sets)
    while n_targets:
        repartitioned_df = targets_df.repartition(
            runtime.compute_task_count(spark, n_targets, *FOLDERS_PER_TASK)
        )
        listing_df, counts = runtime.checkpoint_with(
            repartitioned_df.mapInArrow(
                list_targets, from_arrow_schema(listing_schema)
            ),
            sets=count("location"),
            visits=count("path"),
        )
        level_dfs.append(
            listing_df.where(col("location").isNotNull()).select(*_SET_SCHEMA.names)
        )
        targets_df = listing_df.where(col("path").isNotNull()).select(
            *_LISTING_TARGET_SCHEMA.names
        )
        n_targets = counts["visits"]
        n_sets = n_sets + counts["sets"]
    n_tasks = runtime.compute_task_count(spark, n_sets, *HEADERS_PER_TASK)
    return runtime.checkpoint(
        reduce(DataFrame.union, level_dfs).repartitionByRange(n_tasks, "file_path")
    )


def _set_to_row(shape_set: ShapeSet) -> dict:
    return {
        **shape_set._asdict(),
        "folders": parse_partition_values(shape_set.file_path),
    }


def _append_header_columns(
    batch: pa.RecordBatch, headers: Iterable[tuple[dbf.Header, shp.Header | None]]
) -> pa.RecordBatch:
    dbf_headers, shp_headers = zip(*headers)
    schema_ids = {
        fields: i for i, fields in enumerate({header.fields for header in dbf_headers})
    }
    distinct_schemas = pa.array(
        [[tuple(field) for field in fields] for fields in schema_ids],
        pa.list_(_FIELD_TYPE),
    )
    columns = [
        pa.array([header.n_records for header in dbf_headers], pa.int64()),
        distinct_schemas.take([schema_ids[header.fields] for header in dbf_headers]),
        pa.array([header and header.code for header in shp_headers], pa.int32()),
        *(
            pa.array(
                [header and header.box[side] for header in shp_headers], pa.float64()
            )
            for side in range(4)
        ),
    ]
    return pa.RecordBatch.from_arrays(
        batch.columns + columns, batch.schema.names + _HEADER_SCHEMA.names
    )


def _schema_with_headers(sets: DataFrame) -> str:
    return f"{sets.schema.toDDL()}, {from_arrow_schema(_HEADER_SCHEMA).toDDL()}"


def _with_layer_and_family(headers: DataFrame) -> DataFrame:
    family = shape_code_to_family(col("shape_code"))
    return headers.withColumns(
        {"own_layer": names.own_layer(col("file_path")), "family": family}
    )
