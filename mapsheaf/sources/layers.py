"""Read and write layers through the ``shape`` format, for archives of any size."""

from __future__ import annotations

import hashlib
import weakref
from collections.abc import Sequence
from contextlib import nullcontext
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    struct,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

from mapsheaf import runtime
from mapsheaf.functions.names import partition_folder, quoted
from mapsheaf.model import FILE, RECORD, SET_NAME
from mapsheaf.sources import catalog, storage
from mapsheaf.sources.datasource import INDEX_SCHEMA_FILE, LISTING_OPTION, register
from mapsheaf.sources.listing import Paths, ShapeSetSearch, ShapeSet, to_path_list
from mapsheaf.sources.options import (
    FORMAT_NAME,
    ReadOptions,
    WriteOptions,
    format_option_value,
)
from mapsheaf.sources.publication import StagedCommit, publishing
from mapsheaf.sources.scan import Scan
from mapsheaf.sources.schema import NO_SETS_MESSAGE, merge_schema
from mapsheaf.sources.volumes import DEFAULT_SET_NAME

# Maximum number of headers to read during query planning. Above this, a Spark job reads them.
LOCAL_HEADER_LIMIT = 10_000
# Rows are hashed into volumes, so each volume targets this fraction of the size limit to allow for skew.
_VOLUME_FILL_RATIO = 0.9

_views: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def read_layer(
    spark: SparkSession,
    paths: Paths,
    layer: str | None = None,
    *,
    schema: StructType | str | None = None,
    columns: Sequence[str] | None = None,
    partition_filter: Column | str | None = None,
    **options: Any,
) -> DataFrame:
    """Load the shapefile sets named ``*_<layer>.dbf`` from one or more folders or glob patterns as one DataFrame.

    The schema is merged from all headers unless ``schema`` is given. ``columns`` prunes an inferred
    schema: other columns are not decoded, and no .shp is opened unless geometry is selected. Columns
    missing from every set are ignored. ``partition_filter`` is a predicate on the ``key=value`` partition
    columns; no records are read from partitions that fail it. Other ``options`` are passed to the data source.
    """
    declared_schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    read_options = _plan_read_options(
        spark,
        paths,
        {**options, "shapeType": layer, "columns": columns},
        declared_schema,
        partition_filter,
    )
    return _load(spark, declared_schema, read_options)


def read_first_features(
    spark: SparkSession, paths: Paths, layer: str | None, schema: str, n: int
) -> DataFrame:
    """Return the first ``n`` features by file and record, with ``__file__``, ``__record__`` and the ``schema`` columns.

    Sets are read in path order, in exponentially growing batches, until enough features are found.
    """
    register(spark)
    read_schema = DataType.fromDDL(f"{FILE} string, {RECORD} bigint, {schema}")
    pending_df = catalog.find_sets(spark, paths, layer).select(*ShapeSet._fields)
    result_df = _load(spark, read_schema, {LISTING_OPTION: "[]"}).limit(0)
    n_found = 0
    batch_size = 4
    while n_found < n and (sets := pending_df.orderBy("file_path").take(batch_size)):
        candidates_df = _load(
            spark,
            read_schema,
            _stringify_options({LISTING_OPTION: sets, "limitPerSet": n - n_found}),
        )
        batch_df, metrics = runtime.checkpoint_with(
            candidates_df.orderBy(FILE, RECORD).limit(n - n_found), n=count("*")
        )
        result_df = result_df.union(batch_df)
        n_found = n_found + metrics["n"]
        pending_df = pending_df.where(col("file_path") > sets[-1].file_path)
        batch_size = min(8 * batch_size, LOCAL_HEADER_LIMIT)
    return result_df


def create_view(
    spark: SparkSession,
    name: str,
    path: str,
    layer: str | None = None,
    *,
    schema: str | None = None,
    **options: Any,
) -> None:
    """Register a layer as a temporary SQL view over the ``shape`` format.

    Spark pushes neither column pruning nor predicates down to the format, so restrict the view with ``schema`` or
    ``columns`` and with ``folderFilter``. Spark also caches a view's file listing; use ``refresh_view`` to update it.
    """
    declared_schema = schema and DataType.fromDDL(schema)
    read_options = _plan_read_options(
        spark, path, {**options, "shapeType": layer}, declared_schema
    )
    read_options.pop(LISTING_OPTION, None)
    options_sql = ", ".join(
        f"{quoted(key)} {_quote_sql_string(value)}"
        for key, value in read_options.items()
    )
    columns = f"({schema})" if schema else ""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quoted(name)} {columns} USING {FORMAT_NAME} OPTIONS ({options_sql})"
    )
    recreate_view = partial(
        create_view, name=name, path=path, layer=layer, schema=schema, **options
    )
    _views.setdefault(spark, {})[name] = recreate_view


def refresh_view(spark: SparkSession, name: str) -> None:
    """Recreate a view registered by ``create_view`` to pick up the current sets and fields in its folder."""
    _views[spark][name](spark)


def read_catalog_layers(
    headers_df: DataFrame, selected_df: DataFrame | None = None, **options: Any
) -> dict[str, DataFrame]:
    """Return one DataFrame per ``own_layer`` value in a header catalog, planning all reads together.

    Schemas are always merged over the whole catalog. If ``selected_df`` is given, only its sets are read.
    """
    spark = headers_df.sparkSession
    register(spark)
    raw_options = _with_default_options(spark, options)
    parsed_options = ReadOptions.parse(raw_options)
    fields_by_layer = catalog.collect_distinct_fields(headers_df, col("own_layer"))
    if not fields_by_layer:
        raise FileNotFoundError(NO_SETS_MESSAGE)
    schemas = {
        layer: merge_schema(fields, {}, parsed_options)
        for layer, fields in fields_by_layer.items()
    }
    all_columns = StructType(
        [column for schema in schemas.values() for column in schema]
    )
    index = catalog.write_index(
        headers_df if selected_df is None else selected_df,
        Scan(all_columns, parsed_options),
        md5("own_layer"),
    )
    return {
        layer: _load(
            spark,
            schema,
            {
                **raw_options,
                "index": f"{index}/group={hashlib.md5(layer.encode()).hexdigest()}",
            },
        )
        for layer, schema in schemas.items()
    }


def write_layer(
    frame: DataFrame,
    path: str,
    layer: str | None = None,
    *,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    set_bytes: DataFrame | None = None,
    within: StagedCommit | None = None,
    **options: Any,
) -> None:
    """Write a DataFrame as shapefile sets named ``<set name>V<number>_<layer>``.

    ``mode`` is a Spark save mode. The target folder counts as existing if it contains any set.

    The string column ``__set__`` gives each row's set name, which may have a folder prefix. The columns
    in ``partition_by`` are prepended as ``key=value`` partition folders. Rows are then repartitioned by
    set name, and skewed names are split across several tasks. To get exactly one set per name
    whenever it fits in ``maxFileBytes``, pass ``set_bytes``: one row per ``__set__`` with the size of its
    largest file in ``n_bytes``.

    The write is all-or-nothing. To commit several writes together, pass the same
    ``publishing(spark, path)`` commit as ``within``.
    """
    register(frame.sparkSession)
    raw_options = _stringify_options(
        {
            **options,
            "shapeType": layer,
            "path": runtime.qualify_path(frame.sparkSession, path),
        }
    )
    if mode in ("error", "errorifexists", "ignore"):
        listing = ShapeSetSearch(raw_options["path"], missing_ok=True).first_steps()
        if listing.sets or listing.further:
            if mode == "ignore":
                return
            raise FileExistsError(
                f"{path} already holds sets; write with mode 'append' or 'overwrite'"
            )
    elif mode not in ("append", "overwrite"):
        raise ValueError(f"Unknown save mode {mode!r}")
    if partition_by:
        name = col(SET_NAME) if SET_NAME in frame.columns else lit(None)
        segments = [
            *map(partition_folder, partition_by),
            coalesce(name, lit(DEFAULT_SET_NAME)),
        ]
        frame = frame.withColumn(SET_NAME, concat_ws("/", *segments)).drop(
            *partition_by
        )
    if set_bytes is not None:
        frame = _repartition_by_volume(
            frame, set_bytes, WriteOptions.parse(raw_options).max_file_bytes
        )
    elif SET_NAME in frame.columns:
        frame = frame.hint("rebalance", SET_NAME).sortWithinPartitions(SET_NAME)
    with (
        nullcontext(within) if within else publishing(frame.sparkSession, path)
    ) as commit:
        if mode == "overwrite":
            commit.displace_sets()
        with runtime.activated(frame.sparkSession):
            frame.write.format(FORMAT_NAME).mode("append").options(
                **raw_options, staging=commit.staging
            ).save()


def _plan_read_options(
    spark: SparkSession,
    paths: Paths,
    options: dict[str, Any],
    schema: StructType | None = None,
    partition_filter: Column | str | None = None,
) -> dict[str, str]:
    """Return read options with an inline listing if the read can be planned locally, else with a Spark-built index."""
    register(spark)
    raw_options = _with_default_options(spark, options)
    raw_options |= {
        name: runtime.qualify_path(spark, value)
        for name, value in raw_options.items()
        if name.lower() == "basepath"
    }
    parsed_options = ReadOptions.parse(raw_options)
    qualified_paths = [
        storage.normalize(runtime.qualify_path(spark, path))
        for path in to_path_list(paths)
    ]
    raw_options |= (
        {"path": qualified_paths[0]}
        if len(qualified_paths) == 1
        else {"paths": format_option_value(qualified_paths)}
    )
    search = parsed_options.search(qualified_paths)
    listing = search.first_steps()
    exceeds_header_limit = schema is None and len(listing.sets) > LOCAL_HEADER_LIMIT
    if listing.further or exceeds_header_limit or partition_filter is not None:
        sets = catalog.complete_search(spark, search, listing)
        return {
            **raw_options,
            "index": _build_read_index(sets, parsed_options, schema, partition_filter),
        }
    if not listing.sets and schema is None:
        raise FileNotFoundError(NO_SETS_MESSAGE)
    return {**raw_options, LISTING_OPTION: format_option_value(listing.sets)}


def _build_read_index(
    sets: DataFrame,
    options: ReadOptions,
    schema: StructType | None,
    condition: Column | str | None,
) -> str:
    """Infer the schema from headers if none is given, prune partitions, then write the index and return its path."""
    partition_types = (
        catalog.infer_partition_types(sets)
        if schema is None or condition is not None
        else {}
    )
    if schema is None:
        fields_by_group = catalog.collect_distinct_fields(
            catalog.with_headers(sets, options.wants_geometry), lit("all")
        )
        if not fields_by_group:
            raise FileNotFoundError(NO_SETS_MESSAGE)
        schema = merge_schema(fields_by_group["all"], partition_types, options)
    if condition is not None and (partition_types or not sets.isEmpty()):
        types = {
            key: schema[key].dataType if key in schema.names else inferred
            for key, inferred in partition_types.items()
        }
        values = [
            try_element_at("folders", lit(key)).try_cast(dtype).alias(key)
            for key, dtype in types.items()
        ]
        sets = (
            sets.select(struct("*").alias("__row__"), *values)
            .where(condition)
            .select("__row__.*")
        )
    index = catalog.write_index(sets, Scan(schema, options), lit("all")) + "/group=all"
    storage.make_folder(index)
    storage.write(f"{index}/{INDEX_SCHEMA_FILE}", schema.json().encode())
    return index


def _repartition_by_volume(
    frame: DataFrame, set_bytes: DataFrame, max_file_bytes: int
) -> DataFrame:
    n_volumes = ceil(col("n_bytes") / (max_file_bytes * _VOLUME_FILL_RATIO)).alias(
        "__volumes__"
    )
    oversized_df = runtime.checkpoint_lookup_table(
        set_bytes.where(col("n_bytes") > max_file_bytes).select(SET_NAME, n_volumes)
    )
    if oversized_df is None:
        return frame.repartition(SET_NAME).sortWithinPartitions(SET_NAME)
    # Rows may be duplicates, so salt by a generated row ID. Checkpointing keeps the IDs stable.
    numbered_df = runtime.checkpoint(
        frame.withColumn("__serial__", monotonically_increasing_id())
    )
    salt = pmod(xxhash64("__serial__"), col("__volumes__"))
    salted_df = numbered_df.join(oversized_df, SET_NAME, "left").repartition(
        col(SET_NAME), salt
    )
    return salted_df.drop("__volumes__", "__serial__").sortWithinPartitions(SET_NAME)


def _load(
    spark: SparkSession, schema: StructType | None, options: dict[str, str]
) -> DataFrame:
    return spark.read.options(**options).load(format=FORMAT_NAME, schema=schema)


def _with_default_options(
    spark: SparkSession, options: dict[str, Any]
) -> dict[str, str]:
    return _stringify_options(
        {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    )


def _stringify_options(options: dict[str, Any]) -> dict[str, str]:
    return {
        name: format_option_value(value)
        for name, value in options.items()
        if value is not None
    }


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
