import random
from collections import Counter

import pytest

from mapsheaf.llm import documents, queries, substring_dedup
from tests.llm import by_hand, samples


def test_removes_windows_seen_in_earlier_documents(spark, folder):
    expected = Counter(
        (
            doc_id,
            len(words),
            len(words) - len(retained_words),
            by_hand.sha256(" ".join(retained_words)),
        )
        for doc_id, words, retained_words in by_hand.remove_duplicate_spans(
            samples.read(folder)
        )
    )
    assert samples.count_rows(queries.repeated_passages(spark, folder)) == expected


@pytest.mark.parametrize(("window", "load"), [(1, 0.25), (7, 0.001), (11, 1000)])
def test_finds_all_duplicates_at_any_sketch_load_factor(spark, window, load):
    rng = random.Random(window)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 60)))) for i in range(80)]
    rows = substring_dedup.remove_duplicate_substrings(
        samples.make_documents_df(spark, docs), window, load
    ).collect()
    expected = {
        doc_id: retained_words
        for doc_id, _, retained_words in by_hand.remove_duplicate_spans(docs, window)
    }
    assert {row.doc_id: row.text.split() for row in rows} == expected


def test_preserves_whitespace_in_retained_text(spark):
    docs_df = samples.make_documents_df(
        spark, [(1, "a b c"), (2, " x\ty\n\na  b\nc z\n")]
    )
    deduplicated = (
        substring_dedup.remove_duplicate_substrings(docs_df, window=3)
        .where("doc_id = 2")
        .first()
    )
    assert (deduplicated.text, deduplicated.removed) == (" x\ty\n\nz\n", [(2, 5)])


def test_sketch_has_low_false_positive_rate(spark):
    docs_df = samples.make_documents_df(
        spark, ((i, samples.make_text(i, 1000)) for i in range(100))
    )
    candidates_df = substring_dedup._find_candidate_spans(
        docs_df.select(documents.identity(), documents.utf8_bytes()), 50, 0.25
    )
    assert (
        sum(span.end - span.start - 49 for span in candidates_df.collect())
        < 0.02 * 100_000
    )
