"""All credentials in these tests are fake."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from mapsheaf.llm import queries, secret_scan
from tests.llm import by_hand, samples


@pytest.fixture(scope="module")
def scorer(spark, tables):
    return secret_scan.train(
        secret_scan.build_training_samples(queries.table(spark, tables, "documents"))
    )


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def test_known_patterns_match_reference_without_python_udfs(spark, folder):
    expected = Counter()
    for doc_id, text in samples.read(folder):
        spans = by_hand.find_known_secrets(text)
        kind_counts = Counter(kind for kind, *_ in spans)
        counts = kind_counts["assign"], kind_counts["access"], kind_counts["hex"]
        expected[
            doc_id, *counts, by_hand.sha256(format_spans(spans)), format_spans(spans)
        ] += 1
    report_df = queries.secret_report(spark, folder)
    rows = [
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "random" not in span),
        )
        for row in report_df.collect()
    ]
    assert Counter(rows) == expected
    assert not samples.uses_python_udf(report_df)


def test_assignment_span_includes_keyword_but_only_value_is_redacted(spark, scorer):
    docs_df = samples.make_documents_df(
        spark, [(1, "😀 Token = '0123456789abcdef' passwd:tooshort")]
    )
    assert (
        format_spans(secret_scan.find_secrets(docs_df, scorer).first().spans)
        == "assign:2:27,hex:11:27"
    )
    assert (
        secret_scan.redact(docs_df, scorer, "*").first().text
        == "😀 Token = '*' passwd:tooshort"
    )


def test_scorer_distinguishes_unseen_keys_from_unseen_words(
    spark, large_tables, scorer
):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        string.hexdigits[:16],
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    texts = [text for _, text in samples.read(large_tables)[5000:]]
    words = {
        word
        for text in texts
        for word in text.split()
        if len(word) >= 16 and word.isascii() and word.isalpha()
    }
    labelled_tokens = [(key, True) for key in keys] + [(word, False) for word in words]
    tokens_df = spark.createDataFrame(labelled_tokens, ["token", "is_key"])
    is_flagged = scorer.bits_per_character(col("token")) >= scorer.threshold
    flag_rates = dict(
        tokens_df.groupBy("is_key").agg(avg(is_flagged.cast("int"))).collect()
    )
    assert flag_rates[True] >= 0.98 and flag_rates[False] <= 0.01


def test_scorer_trains_on_custom_labelled_samples(spark):
    rows = [
        ("xyxyxyxyxyxy", True),
        ("xxxxyyyyzzzz", False),
        (None, True),
        ("", False),
        ("é", True),
        ("ab", None),
    ] * 20
    custom_scorer = secret_scan.train(
        spark.createDataFrame(rows, "token string, is_secret boolean"), threshold=0.5
    )
    secrets_df = secret_scan.find_secrets(
        samples.make_documents_df(spark, [(1, f"é {'xy' * 8} {'x' * 8}{'y' * 8}")]),
        custom_scorer,
    )
    assert format_spans(secrets_df.first().spans) == "random:2:18"


def test_redact_masks_secrets_and_preserves_other_content(spark, scorer):
    cases = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "0123456789abcdef": "*",
        "\ufeff😀 token='xx0123456789abcdef0yy'\ufeff é q7Zp3XvK9wLm2TfR8bYc4HnJ\ufeff.": (
            "\ufeff😀 token='*'\ufeff é *\ufeff."
        ),
        "AKIAABCDEFGHIJKLMN, " * 600: "*, " * 600,
    }
    docs_df = samples.make_documents_df(spark, enumerate(cases)).withColumn(
        "spans", lit(7)
    )
    assert sorted(secret_scan.redact(docs_df, scorer, "*").collect()) == [
        (i, text, 7) for i, text in enumerate(cases.values())
    ]
