import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mapsheaf.llm import language_model, queries, words
from tests.llm import by_hand, samples
from tests.support import plans


def assert_scores(result, expected):
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: (str(row[:3]), row[3]))
        for rows in (result.collect(), expected)
    )
    assert [row[:3] for row in actual_rows] == [row[:3] for row in expected_rows]
    assert [row[3] for row in actual_rows] == pytest.approx(
        [row[3] for row in expected_rows], rel=1e-9
    )


def test_scores_documents_with_leave_one_out_counts(spark, folder):
    assert_scores(
        queries.backoff_scores(spark, folder),
        by_hand.backoff_scores(samples.read(folder)),
    )


@pytest.mark.parametrize(("order", "passes"), [(1, 1), (2, 3), (4, 2)])
def test_scores_are_independent_of_block_size_and_pass_count(spark, order, passes):
    docs = [(i, samples.make_text(i % 25, i * 3)) for i in range(40)]
    result = language_model.score(
        samples.make_documents_df(spark, docs),
        order=order,
        backoff=0.3,
        passes=passes,
        block_bytes=500,
    )
    assert_scores(result, by_hand.backoff_scores(docs, order, 0.3))


@pytest.mark.parametrize(
    "corpus", [[], [(1, "the cat sat on the mat"), (2, None), (3, "The cat ran")]]
)
def test_scores_documents_against_reference_corpus(spark, corpus):
    docs = [(1, "the cat sat"), (2, "mat the ran dog"), (3, None)]
    result = language_model.score(
        samples.make_documents_df(spark, docs),
        samples.make_documents_df(spark, corpus).select("text"),
        passes=2,
    )
    assert_scores(result, by_hand.backoff_scores(docs, corpus=corpus))


def test_ngrams_are_shuffled_and_read_once(spark, monkeypatch):
    shuffles = plans.track_checkpoint_shuffles(spark, monkeypatch)
    docs = [(i, samples.make_text(i % 4, 50)) for i in range(12)]
    language_model.score(
        samples.make_documents_df(spark, docs), passes=1, block_bytes=500
    )
    assert [
        shuffle.is_reused for shuffle in shuffles if "ngram" in shuffle.columns
    ] == [False]


@pytest.mark.parametrize(
    "corpus", [None, [(1, samples.make_text(1, 80)), (1, None), (None, "a b a b")]]
)
def test_edge_case_scores_match_reference_across_many_hash_ranges(
    spark, monkeypatch, corpus
):
    monkeypatch.setattr(language_model, "NGRAMS_PER_TASK", (50, 50))
    edge_case_docs = [
        (None, "a b a"),
        (None, None),
        (20, ""),
        (21, " \t"),
        (22, "a"),
        (22, "b a"),
        (23, "a " * 70),
    ]
    docs = [(i, samples.make_text(i % 3, 40)) for i in range(10)] + edge_case_docs * 2
    corpus_df = corpus and samples.make_documents_df(spark, corpus)
    result = language_model.score(
        samples.make_documents_df(spark, docs), corpus_df, passes=3, block_bytes=500
    )
    assert_scores(result, by_hand.backoff_scores(docs, corpus=corpus))


def test_joined_counts_are_sorted_by_hash_and_can_exceed_int32():
    int32_max = 2**31 - 1
    first_place = 3
    second_place = (1 << 32) + 6
    third_place = 2 << 32
    lookup_rows = [
        (9, second_place, int32_max),
        (9, first_place, int32_max),
        (4, third_place, 1),
        (-5, first_place, 1),
        (2, first_place, 1),
    ]
    corpus_rows = [
        (9, language_model._NOT_FOUND, int32_max),
        (-5, language_model._NOT_FOUND, 7),
    ]
    hashes, places, counts = zip(*lookup_rows, *corpus_rows, strict=True)
    batch = pa.record_batch(
        {"ngram": hashes, "place": places, "n": pa.array(counts, pa.int32())}
    )
    (result_batch,) = language_model._join_ngram_counts(iter([batch[:3], batch[3:]]))
    assert [tuple(row.values()) for row in result_batch.to_pylist()] == [
        (0, 3, [7, 0, 2 * int32_max]),
        (1, 6, [2 * int32_max]),
    ]


def test_common_text_has_lower_perplexity_than_shuffled_or_unknown_words(spark):
    common_docs = [(i, "the cat sat on the mat today") for i in range(5)]
    docs = [
        *common_docs,
        (10, "mat the today on cat the sat"),
        (11, "zig zag zig zag zig zag"),
        (12, ""),
    ]
    perplexities = dict(
        language_model.score(samples.make_documents_df(spark, docs), passes=1)
        .select("doc_id", "perplexity")
        .collect()
    )
    assert perplexities[0] < perplexities[10] < perplexities[11]
    assert perplexities[12] is None


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-9, 9) | st.integers(-(2**63), 2**63 - 1)))
def test_argsort_hashes_is_stable_even_when_only_low_bits_differ(hashes):
    assert words.argsort_hashes(np.array(hashes, np.int64)).tolist() == sorted(
        range(len(hashes)), key=hashes.__getitem__
    )


@pytest.mark.parametrize("block_bytes", [1 << 10, 1 << 30])
def test_batch_limit_leaves_scores_and_spark_conf_unchanged(spark, block_bytes):
    docs = [(i, samples.make_text(i % 4, 10 * i)) for i in range(12)]
    original_conf = spark.conf.getAll
    result = language_model.score(
        samples.make_documents_df(spark, docs), passes=1, block_bytes=block_bytes
    )
    assert spark.conf.getAll == original_conf
    assert_scores(result, by_hand.backoff_scores(docs))
