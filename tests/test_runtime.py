"""Test the library's Spark session requirements and configuration. Cluster sessions are mocked."""

from unittest.mock import Mock

import pytest

from mapsheaf import runtime


def cluster(checkpoint_dir=None):
    spark = Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext._jsc.hadoopConfiguration.return_value = {
        "fs.defaultFS": "hdfs://names:8020/"
    }
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return spark


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(cluster())
    spark = cluster("hdfs://names:8020/scratch")
    runtime.shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs://names:8020/scratch"
    )


def test_paths_without_scheme_resolve_to_default_filesystem(spark):
    assert runtime.qualify_path(spark, "maps") == "maps"
    assert runtime.qualify_path(cluster(), "/maps") == "hdfs://names:8020/maps"
    assert runtime.qualify_path(cluster(), "file:/maps") == "file:/maps"
    with pytest.raises(ValueError, match="absolute"):
        runtime.qualify_path(cluster(), "maps")


def test_defaults_do_not_override_user_config_and_are_unset_on_exit(spark):
    with runtime.defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.pivotMaxValues": "5"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.pivotMaxValues") == "5"
    assert spark.conf.get("spark.sql.pivotMaxValues", None) is None


def test_lookup_table_is_broadcast_only_within_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(runtime, "MOST_BROADCAST_ROWS", 5)
    assert runtime.checkpoint_lookup_table(spark.range(0)) is None
    for n_rows, is_broadcast in ((5, True), (6, False)):
        with runtime.defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            spark.range(99).join(
                runtime.checkpoint_lookup_table(spark.range(n_rows)), "id"
            ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
