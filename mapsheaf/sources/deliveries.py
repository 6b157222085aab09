"""Group the files of a shapefile upload log into sets, validate the sets and read their features.

The log has one row per received file: delivery_id, file_name, issued_at, arrived_at and file_bytes.
Its contents are untrusted, so corruption is reported as a status and never raises an exception.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bool_or, col, first, lit, right, when
from pyspark.sql.types import DataType, LongType, StructField, StructType

from mapsheaf import model, runtime
from mapsheaf.functions import names
from mapsheaf.kernels import ragged
from mapsheaf.kernels.shapes import nest
from mapsheaf.sources import dbf, shp
from mapsheaf.sources.block import FeatureBlock
from mapsheaf.sources.chunks import ShapeSetReader, coalesce_chunks
from mapsheaf.sources.options import ReadOptions

STATUS_VALID = "sound"
SET_KEY = ["delivery_id", "stem"]

_VALIDATION_SCHEMA = (
    "status string, n_records bigint, n_deleted bigint, n_null_shapes bigint"
)
_BBOX_DDL = ", ".join(f"{side} double" for side in model.BBOX_COLUMNS)
_RECORD_INDEX_SCHEMA = f"stated_box struct<{_BBOX_DDL}>, records array<struct<offset_words bigint, length_words bigint, {_BBOX_DDL}>>"


def filter_delivery_files(
    files: DataFrame, endings: Sequence[str], layer: str | None = None
) -> DataFrame:
    """Filter to files with one of the given extensions (such as "dbf") and add ``stem`` and ``ending``."""
    file_name = col("file_name")
    predicate = lit(False)
    for extension in endings:
        predicate |= file_name.endswith(
            f".{extension}" if layer is None else f"_{layer}.{extension}"
        )
    return files.where(predicate).withColumns(
        {"stem": names.strip_extension(file_name), "ending": right(file_name, lit(3))}
    )


def pair_files(
    files: DataFrame, layer: str | None = None, endings: Sequence[str] = ("dbf", "shp")
) -> DataFrame:
    """Pivot to one row per delivery and stem: the .dbf's issued_at and, per extension, the bytes and ``has_<ending>``.

    Partial aggregation deduplicates rows before the shuffle.
    """
    aggregations = [
        F.max(when(col("ending") == "dbf", col("issued_at"))).alias("issued_at")
    ]
    for extension in endings:
        has_extension = col("ending") == extension
        aggregations.append(
            first(when(has_extension, col("file_bytes")), ignorenulls=True).alias(
                extension
            )
        )
        aggregations.append(bool_or(has_extension).alias(f"has_{extension}"))
    return (
        filter_delivery_files(files, endings, layer)
        .groupBy(*SET_KEY)
        .agg(*aggregations)
    )


def check_sets(sets: DataFrame) -> DataFrame:
    """Validate each set, adding its ``status`` and, if it is valid, n_records, n_deleted and n_null_shapes.

    The status is the first match among no_dbf, no_shp, bad_dbf, bad_shp, count_mismatch and sound (valid).
    """
    runtime.ship_package(sets.sparkSession)
    # Marked non-deterministic so that a filter on the status doesn't evaluate the UDF a second time.
    validate_udf = arrow_udf(
        _apply_in_slices(_validate_files), _VALIDATION_SCHEMA
    ).asNondeterministic()
    status = (
        when(~col("has_dbf"), "no_dbf")
        .when(~col("has_shp"), "no_shp")
        .otherwise(col("status"))
    )
    validated_df = sets.withColumn("found", validate_udf("dbf", "shp")).select(
        *sets.columns, "found.*"
    )
    return validated_df.withColumn("status", status)


def sound(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(col("status") == STATUS_VALID)


def get_invalid_sets(validated_df: DataFrame) -> DataFrame:
    """Return the sets that failed validation, with the columns stored in quarantine."""
    return validated_df.where(col("status") != STATUS_VALID).select(
        *SET_KEY, "status", "dbf", "shp"
    )


def with_record_index(sets: DataFrame) -> DataFrame:
    """Add the header's ``stated_box`` and ``records`` (offset, length and computed bounding box) to valid sets."""
    runtime.ship_package(sets.sparkSession)
    record_index_udf = arrow_udf(
        _apply_in_slices(_build_record_index), _RECORD_INDEX_SCHEMA
    ).asNondeterministic()
    return sets.withColumn("found", record_index_udf("shp")).select(
        *sets.columns, "found.*"
    )


def read_features(
    sets: DataFrame, schema: str, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Decode valid sets into one row per feature, with ``passthrough_columns``, ``rec`` and the ``schema`` columns.

    Values that can't be cast to the declared type become null.
    """
    declared_fields = DataType.fromDDL(schema).fields
    output_schema = StructType(
        [
            *(sets.schema[name] for name in passthrough_columns),
            StructField("rec", LongType()),
            *declared_fields,
        ]
    )
    decoded_fields = [StructField(model.RECORD, LongType()), *declared_fields]
    options = ReadOptions(strict_casts=False)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(runtime.small_slices, batches)):
            files = zip(
                batch["stem"].to_pylist(),
                batch["dbf"].to_pylist(),
                batch["shp"].to_pylist(),
            )
            readers = (
                ShapeSetReader(
                    stem,
                    pa.BufferReader(dbf_bytes),
                    pa.BufferReader(shp_bytes),
                    constants={model.SET_NAME: row_index},
                )
                for row_index, (stem, dbf_bytes, shp_bytes) in enumerate(files)
            )
            for chunk_group in coalesce_chunks(
                chunk for reader in readers for chunk in reader.chunks()
            ):
                block = FeatureBlock(chunk_group, options)
                passthrough = batch.select(passthrough_columns).take(
                    block.constant(model.SET_NAME)
                )
                yield pa.RecordBatch.from_arrays(
                    [*passthrough.columns, *map(block.column, decoded_fields)],
                    output_schema.names,
                )

    runtime.ship_package(sets.sparkSession)
    return sets.select(
        *dict.fromkeys([*passthrough_columns, "stem", "dbf", "shp"])
    ).mapInArrow(decode, output_schema)


def _apply_in_slices(func: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """Wrap a function over columns of file contents so that it processes a few files at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), [str(i) for i in range(len(columns))])
        return pa.concat_arrays(
            [func(*batch_slice.columns) for batch_slice in runtime.small_slices(batch)]
        )

    return apply


class _ShpBatch:
    """The records of a batch of .shp files. A file with a corrupt header or record framing contributes none."""

    def __init__(self, files: pa.Array):
        self.headers, bodies, sizes = zip(*map(self._frame, files.to_pylist()))
        self.counts = np.array([len(record_sizes) for record_sizes in sizes])
        file_codes = np.repeat(
            [header.code if header else 0 for header in self.headers], self.counts
        )
        self.records = shp.Records(
            b"".join(bodies), np.concatenate(sizes).astype(np.int64), file_codes
        )
        self.damaged = np.array([header is None for header in self.headers])
        self.damaged[ragged.owners(self.counts)[self.records.faulty]] = True

    @staticmethod
    def _frame(data: bytes | None) -> tuple[shp.Header | None, bytes, list[int]]:
        try:
            header = shp.read_header(pa.BufferReader(data or b""), len(data or b""))
        except model.CorruptFileError:
            return None, b"", []
        body = data[shp.HEADER_BYTES :]
        sizes = shp.complete_record_sizes(body, len(body))
        return (header, body, sizes) if sum(sizes) == len(body) else (None, b"", [])


def _read_deletion_flags(data: bytes | None) -> np.ndarray | None:
    """Return a boolean mask of the deleted records in a .dbf, or None if the file is corrupt."""
    try:
        header = dbf.read_header(pa.BufferReader(data or b""), len(data or b""))
    except model.CorruptFileError:
        return None
    return (
        np.frombuffer(
            data[header.length :: header.record_length], np.uint8, header.n_records
        )
        == dbf.DELETED_FLAG
    )


def _validate_files(dbf_files: pa.Array, shp_files: pa.Array) -> pa.Array:
    shp_batch = _ShpBatch(shp_files)
    null_masks = np.split(
        shp_batch.records.codes == 0, ragged.offsets(shp_batch.counts)[1:-1]
    )
    results = []
    for is_deleted, is_shp_corrupt, is_null in zip(
        map(_read_deletion_flags, dbf_files.to_pylist()), shp_batch.damaged, null_masks
    ):
        if is_deleted is None or is_shp_corrupt:
            results.append(
                ("bad_dbf" if is_deleted is None else "bad_shp", None, None, None)
            )
        elif len(is_deleted) != len(is_null):
            results.append(("count_mismatch", None, None, None))
        else:
            results.append(
                (
                    STATUS_VALID,
                    len(is_deleted),
                    np.count_nonzero(is_deleted),
                    np.count_nonzero(is_null & ~is_deleted),
                )
            )
    count_fields = dict.fromkeys(
        ("n_records", "n_deleted", "n_null_shapes"), pa.int64()
    )
    return pa.array(results, pa.struct({"status": pa.string(), **count_fields}))


def _build_record_index(shp_files: pa.Array) -> pa.Array:
    shp_batch = _ShpBatch(shp_files)
    sizes = shp_batch.records.sizes
    batch_offsets = ragged.offsets(sizes)
    file_offsets = (
        shp.HEADER_BYTES
        + batch_offsets[:-1]
        - np.repeat(
            batch_offsets[ragged.offsets(shp_batch.counts)[:-1]], shp_batch.counts
        )
    )
    bboxes = shp_batch.records.vertices(
        np.arange(len(sizes)), ~shp_batch.records.faulty
    ).boxes()
    bbox_columns = [pa.array(side, from_pandas=True) for side in bboxes.T]
    columns = [file_offsets // 2, (sizes - shp.RECORD_HEADER_BYTES) // 2, *bbox_columns]
    records = nest(
        pa.StructArray.from_arrays(
            columns, ["offset_words", "length_words", *model.BBOX_COLUMNS]
        ),
        shp_batch.counts,
    )
    header_bboxes = pa.array(
        [header and header.box for header in shp_batch.headers],
        pa.struct(dict.fromkeys(model.BBOX_COLUMNS, pa.float64())),
    )
    return pa.StructArray.from_arrays(
        [header_bboxes, records], ["stated_box", "records"]
    )
