import math
import statistics

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mapsheaf.plans import models
from mapsheaf.sources.tables import StoredTable
from tests.support.compare import rows, assert_rows_equal

MIN_TEST_ROWS = 150


def assign_split(key, is_labelled):
    return "unlabelled" if not is_labelled else "train" if key % 5 else "test"


def relabel_table(data, output_dir, table, column, relabel):
    """Write a copy of a table with each label replaced by ``relabel(id, label)`` and return the output directory."""
    original = pq.read_table(f"{data.folder}/{table}.parquet")
    labels = pa.array(
        map(relabel, original[0].to_pylist(), original[column].to_pylist()),
        original[column].type,
    )
    pq.write_table(
        original.set_column(original.column_names.index(column), column, labels),
        output_dir / f"{table}.parquet",
    )
    return str(output_dir)


def test_building_usage_model(spark, data, tmp_path):
    schema = "building_id bigint, data_role string, usage_label string, predicted_label string"
    actual = rows(
        models.building_usage_model(spark, data.folder, tmp_path / "report"), schema
    )
    labels = {key: row["usage_label"] for key, row in data.usable("buildings").items()}
    assert_rows_equal(
        [row[:3] for row in actual],
        [
            (key, assign_split(key, label is not None), label)
            for key, label in labels.items()
        ],
    )
    train_labels = [row[2] for row in actual if row[1] == "train"]
    test_rows = [row[2:] for row in actual if row[1] == "test"]
    assert {row[3] for row in actual} <= set(train_labels)
    accuracy = statistics.mean(label == predicted for label, predicted in test_rows)
    assert rows(StoredTable(spark, tmp_path / "report").read()) == [
        (len(test_rows), pytest.approx(accuracy))
    ]
    if len(test_rows) >= MIN_TEST_ROWS:
        majority_class = statistics.mode(train_labels)
        assert (
            accuracy
            >= statistics.mean(label == majority_class for label, _ in test_rows) + 0.2
        )

    relabelled_dir = relabel_table(
        data,
        tmp_path,
        "buildings",
        "usage_label",
        lambda key, label: label if key % 5 else "castle",
    )
    assert_rows_equal(
        [row[::3] for row in rows(models.building_usage_model(spark, relabelled_dir))],
        [row[::3] for row in actual],
    )


def test_street_speed_model(spark, data, tmp_path):
    actual = rows(
        models.street_speed_model(spark, data.folder),
        "street_id bigint, data_role string, speed_kmh double, predicted_kmh double",
    )
    speeds = {key: row["speed_kmh"] for key, row in data.usable("streets").items()}
    expected_splits = [
        (key, assign_split(key, speed is not None and math.isfinite(speed)), speed)
        for key, speed in speeds.items()
    ]
    assert_rows_equal([row[:3] for row in actual], expected_splits)
    assert all(math.isfinite(row[3]) for row in actual)
    test_rows = [row[2:] for row in actual if row[1] == "test"]
    if len(test_rows) >= MIN_TEST_ROWS:
        measured, predicted = zip(*test_rows)
        mean_baseline = [
            statistics.mean(row[2] for row in actual if row[1] == "train")
        ] * len(test_rows)
        assert math.dist(measured, predicted) <= 0.6 * math.dist(
            measured, mean_baseline
        )

    relabelled_dir = relabel_table(
        data,
        tmp_path,
        "streets",
        "speed_kmh",
        lambda key, speed: speed if key % 5 else 999.0,
    )
    assert_rows_equal(
        [row[::3] for row in rows(models.street_speed_model(spark, relabelled_dir))],
        [row[::3] for row in actual],
        1e-9,
    )


def test_predictions_are_null_without_training_rows(spark, data, tmp_path):
    relabel_table(data, tmp_path, "streets", "speed_kmh", lambda key, speed: None)
    relabel_table(data, tmp_path, "buildings", "usage_label", lambda key, label: None)
    for job in (models.street_speed_model, models.building_usage_model):
        assert {row[1:] for row in rows(job(spark, str(tmp_path)))} == {
            ("unlabelled", None, None)
        }
