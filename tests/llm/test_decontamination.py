import random
from collections import Counter

import pytest

from mapsheaf.llm import decontamination, queries
from tests.llm import by_hand, samples


def test_detects_all_benchmark_ngram_overlaps(spark, folder):
    expected = Counter(
        (
            doc_id,
            n_words,
            len(matched_positions),
            len(item_ids),
            by_hand.sha256(",".join(sorted(map(str, item_ids)))),
            bool(matched_positions),
        )
        for doc_id, n_words, matched_positions, item_ids in by_hand.leaks(
            samples.read(folder), samples.read(folder, "benchmark")
        )
    )
    assert samples.count_rows(queries.benchmark_leaks(spark, folder)) == expected


@pytest.mark.parametrize(
    ("window", "bitmap_bytes"), [(6, 1 << 20), (10, 8), (13, 1 << 20)]
)
def test_results_are_exact_with_ties_and_saturated_bitmap(
    spark, monkeypatch, window, bitmap_bytes
):
    monkeypatch.setattr(decontamination, "MOST_BITMAP_BYTES", bitmap_bytes)
    rng = random.Random(window)
    docs = [(i, " ".join(rng.choices("ab", k=rng.randint(0, 50)))) for i in range(80)]
    items = [(f"item {i}", "-".join(rng.choices("AB", k=5 + i))) for i in range(12)]
    benchmark_df = spark.createDataFrame(items, "item_id string, text string")
    actual = [
        (
            row.doc_id,
            row.n_words,
            {i for span in row.spans for i in range(*span)},
            set(row.item_ids),
        )
        for row in sorted(
            decontamination.find_contamination(
                samples.make_documents_df(spark, docs), benchmark_df, window
            ).collect()
        )
    ]
    assert actual == list(by_hand.leaks(docs, items, window))
