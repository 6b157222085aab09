"""Helpers for inspecting executed Spark query plans."""

from typing import NamedTuple


class Shuffle(NamedTuple):
    columns: list[str]
    n_rows: int
    n_partitions: int
    is_reused: bool


def get_shuffles(df):
    """Return the shuffles read by a collected or checkpointed DataFrame; a reused shuffle appears once per read."""

    def collect_shuffles(node, is_reused=False):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return collect_shuffles(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return collect_shuffles(node.plan(), is_reused)
        shuffles = [
            shuffle
            for child in _scala_seq_to_list(node.children())
            for shuffle in collect_shuffles(child, is_reused or "Reused" in node_type)
        ]
        if node_type == "ShuffleExchangeExec":
            columns = [column.name() for column in _scala_seq_to_list(node.output())]
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
            shuffles.append(Shuffle(columns, n_rows, node.numPartitions(), is_reused))
        return shuffles

    return collect_shuffles(df._jdf.queryExecution().executedPlan())


def track_checkpoint_shuffles(spark, monkeypatch):
    """Patch ``DataFrame.checkpoint`` and return a list that accumulates the shuffles of each subsequent checkpoint."""
    dataframe_cls = type(spark.range(0))
    shuffles = []
    original_checkpoint = dataframe_cls.checkpoint

    def patched_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        shuffles.extend(get_shuffles(df))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", patched_checkpoint)
    return shuffles


def _scala_seq_to_list(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
