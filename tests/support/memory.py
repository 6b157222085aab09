"""Helpers for measuring peak Python memory usage and Arrow batch sizes."""

import json
import tracemalloc


def measure_peak_memory(func):
    """Return the result of ``func()`` and the peak bytes allocated by Python and NumPy during the call."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def track_batch_sizes(spark, monkeypatch, log_path):
    """Log the size in bytes of each batch that ``mapInArrow`` passes to Python.

    Returns a function that lists the logged sizes, optionally excluding batches with the column named by ``without``.
    """
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def log_batch(batch):
        with log_path.open("a") as file:
            file.write(json.dumps([batch.nbytes, batch.schema.names]) + "\n")
        return batch

    def patched_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(log_batch, batches)), schema
        )

    def get_batch_sizes(without=None):
        return [
            size
            for size, columns in map(json.loads, log_path.read_text().splitlines())
            if without not in columns
        ]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return get_batch_sizes
