"""Streaming sources, and helpers that run a query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DataType

from mapsheaf import runtime
from mapsheaf.sources import catalog, storage
from mapsheaf.sources.datasource import register
from mapsheaf.sources.ledger import BatchLog, paths_in
from mapsheaf.sources.options import FORMAT_NAME, ReadOptions, format_option_value
from mapsheaf.sources.scan import Scan
from mapsheaf.sources.tables import StoredTable

# Maximum bytes that a micro-batch reads per cluster core.
BATCH_BYTES_PER_CORE = 256 << 20

# By default Spark's file source ignores a new file that is a week older than the newest one.
_NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "1000000d"}
# State that is never evicted by a watermark must be kept on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_layer_stream(
    spark: SparkSession,
    folder: str,
    layer: str,
    schema: str,
    ledger: str,
    batches: int = 1,
    **options: Any,
) -> DataFrame:
    """Stream a layer in the ``shape`` format, discovering new sets with Spark jobs instead of a single process.

    Existing sets are recorded in the batch log at ``ledger``. Call ``discover_sets`` to add more to the running stream.
    """
    register(spark)
    ledger = runtime.qualify_path(spark, ledger)
    discover_sets(spark, folder, layer, schema, ledger, batches, **options)
    reader_options = {
        name: format_option_value(value) for name, value in options.items()
    }
    reader = spark.readStream.format(FORMAT_NAME).options(
        **reader_options, shapeType=layer, ledger=ledger, discover=False
    )
    return reader.schema(schema).load(runtime.qualify_path(spark, folder))


def discover_sets(
    spark: SparkSession,
    folder: str,
    layer: str,
    schema: str,
    ledger: str,
    batches: int = 1,
    **options: Any,
) -> None:
    """List the folder once and add new sets to the batch log at ``ledger``, in about ``batches`` or more micro-batches.

    A set's other files must exist before its .dbf appears, as they do when this library writes them.
    """

    def list_paths(task_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_batch in task_batches:
            for paths in storage.map_concurrently(
                paths_in, task_batch["task"].to_pylist(), task_batch["task"][0].as_py()
            ):
                yield pa.record_batch({"file_path": paths})

    read_options = ReadOptions.parse({**options, "shapeType": layer})
    batch_log = BatchLog(runtime.qualify_path(spark, ledger))
    search = read_options.search(runtime.qualify_path(spark, folder))
    sets_df = catalog.complete_search(spark, search, search.first_steps())
    if logged_tasks := [task for batch in batch_log.batches() for task in batch]:
        seen_paths_df = spark.createDataFrame(
            pa.table({"task": logged_tasks})
        ).mapInArrow(list_paths, "file_path string")
        sets_df = runtime.checkpoint(
            sets_df.join(seen_paths_df.hint("merge"), "file_path", "left_anti")
        )
    totals = catalog.compute_set_totals(sets_df)
    declared_schema = DataType.fromDDL(schema)
    if backlog_bytes := Scan(declared_schema, read_options).cost(*totals):
        batch_bytes = min(
            _get_max_batch_bytes(spark, backlog_bytes, batches),
            read_options.max_batch_bytes,
        )
        scan = Scan(
            declared_schema,
            replace(
                read_options,
                max_partition_bytes=min(read_options.max_partition_bytes, batch_bytes),
            ),
        )
        index_path = catalog.write_index(
            sets_df, scan, lit("all"), batch_log.new_task_folder()
        )
        batch_log.add(
            catalog.list_index_files(f"{index_path}/group=all"),
            scan.task_bytes(*totals),
            batch_bytes,
        )


def read_table_stream(
    spark: SparkSession, path: str, schema: str, batches: int, staging_path: str
) -> DataFrame:
    """Stream a Parquet table, splitting its existing rows into about ``batches`` or more micro-batches.

    A folder is always streamed in place, so files added later are picked up. A single-file table can't grow, and a
    micro-batch can't read part of a file, so it is first repartitioned into ``staging_path``, once.
    """
    staging_table = StoredTable(spark, staging_path)
    if storage.info(storage.normalize(runtime.qualify_path(spark, path))).is_file:
        df = spark.read.schema(schema).parquet(path)
        staging_table.replace(
            df.repartition(batches * max(df.rdd.getNumPartitions(), 1)), label="copy"
        )
        (path,) = staging_table.folders()
    elif staging_table.labels():
        raise ValueError(
            f"{path} was a single file when this stream began; start another stream for the folder"
        )
    (n_bytes,) = spark.read.format("binaryFile").load(path).agg(F.sum("length")).first()
    batch_bytes = _get_max_batch_bytes(spark, n_bytes or 0, batches)
    return (
        spark.readStream.options(
            maxBytesPerTrigger=batch_bytes, **_NO_FILE_AGE_LIMIT_OPTIONS
        )
        .schema(schema)
        .parquet(path)
    )


def run_available_now(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    until_idle: bool = False,
) -> None:
    """Process all available data and stop. A later call with the same ``checkpoint_path`` resumes from there.

    Python sources, such as the ``shape`` format, can't report available data to Spark, so they need ``until_idle``.
    """
    # Streaming shuffles don't use adaptive query execution, and each partition has its own state store.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with runtime.activated(spark), runtime.defaults(
        spark,
        _ROCKSDB_STATE_SETTINGS
        | runtime.SMALL_BATCH_CONF
        | shuffle_conf
        | runtime.get_listing_conf(spark),
    ):
        writer = writer.option(
            "checkpointLocation", runtime.qualify_path(spark, checkpoint_path)
        )
        query = (writer if until_idle else writer.trigger(availableNow=True)).start()
        try:
            if until_idle:
                query.processAllAvailable()
            else:
                query.awaitTermination()
        finally:
            query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, str], None],
    until_idle: bool = False,
) -> None:
    """Call ``write_batch(batch_df, label)`` for each micro-batch. A replayed batch gets the same label."""
    may_be_replay = storage.exists(
        storage.normalize(runtime.qualify_path(stream_df.sparkSession, checkpoint_path))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # ``write_batch`` may skip a replayed batch, but streaming state only advances if the batch is materialized.
        nonlocal may_be_replay
        write_batch(
            runtime.checkpoint(batch_df) if may_be_replay else batch_df,
            f"batch-{batch_id}",
        )
        may_be_replay = False

    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        checkpoint_path,
        until_idle,
    )


def _get_max_batch_bytes(spark: SparkSession, backlog_bytes: int, batches: int) -> int:
    return min(
        backlog_bytes // batches + 1,
        BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
    )
