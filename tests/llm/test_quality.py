from collections import Counter

from pyarrow import parquet
from pyspark.sql.functions import aggregate, assert_true, lit, sequence

from mapsheaf.llm import quality, queries
from tests.llm import by_hand, samples

CLEAN_TEXT = samples.make_text(1, 60)
# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": "just a few words",
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "".join(
        f"menu\n{samples.make_text(i, 9)}\nhome\n" for i in range(9)
    ),
    "stuttering": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "odd_word_length": " ".join("abcdefghijklmnop"),
    "shouting": CLEAN_TEXT.upper(),
    "symbols": CLEAN_TEXT.replace(" ", " | "),
}


def test_metrics_match_reference_without_python_udfs(spark, folder):
    expected = Counter()
    for doc_id, text in samples.read(folder):
        n_words, *_, n_repeat_words = metrics = by_hand.quality_metrics(text)
        expected[
            doc_id, *metrics, n_words < 10 or 100 * n_repeat_words > 20 * n_words
        ] += 1
    report_df = queries.quality_report(spark, folder)
    rows = report_df.collect()
    assert Counter(row[:-1] for row in rows) == expected
    assert not any(row.kept and row.base_failed for row in rows)
    assert not samples.uses_python_udf(report_df)


def test_filter_decisions_match_labels(spark, tables):
    labels = {
        row["doc_id"]: row["quality"]
        for row in parquet.read_table(f"{tables}/labels.parquet").to_pylist()
    }
    rows = queries.quality_report(spark, tables).where("NOT base_failed").collect()
    confusion = Counter(
        (labels[row.doc_id], row.kept) for row in rows if row.doc_id in labels
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_rules_reject_low_quality_texts_in_any_order(spark):
    docs_df = samples.make_documents_df(
        spark, enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values()])
    )
    assert [
        row.rejected_by
        for row in sorted(quality.report(docs_df, quality.RULES).collect())
    ] == [None, *LOW_QUALITY_TEXTS]
    for rules in (quality.RULES, quality.RULES[::-1]):
        assert quality.filter_by_quality(docs_df, rules).collect() == [(0, CLEAN_TEXT)]


def test_rules_short_circuit_on_rejected_documents(spark):
    failing_rule = quality.Rule(
        "failing", lambda metrics: assert_true(metrics["n_words"] >= 10).isNotNull()
    )
    docs_df = samples.make_documents_df(spark, enumerate([CLEAN_TEXT, "short", None]))
    assert (
        quality.filter_by_quality(docs_df, [quality.RULES[0], failing_rule]).count()
        == 1
    )


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(metrics):
        return aggregate(
            sequence(metrics["n_words"], lit(200_000)),
            lit(True),
            lambda acc, i: acc & (i > 0),
        )

    rules = [
        quality.Rule("idle", lambda metrics: metrics["n_words"] < 0),
        quality.Rule("slow", slow_predicate),
        quality.Rule("quick", lambda metrics: metrics["n_words"] < 90),
    ]
    estimates = quality.profile_rules(
        samples.make_documents_df(
            spark, ((i, samples.make_text(i, i)) for i in range(1, 101))
        ),
        rules,
    )
    assert [(estimate.rule.name, estimate.selectivity) for estimate in estimates] == [
        ("quick", 0.89),
        ("slow", 1),
        ("idle", 0),
    ]
