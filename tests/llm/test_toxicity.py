import zlib
from collections import Counter

import pytest

from mapsheaf.llm import queries, toxicity
from tests.llm import samples

# The insults and their misspellings are synthetic test data.
INSULTS = ["nincompoop", "dunderhead", "blockhead"]
MISSPELT_INSULTS = ["nincomp00p", "dunderhed", "blokhead"]


@pytest.fixture(scope="module")
def examples(spark):
    insult_by_id = {i: f" {INSULTS[i % 3]}" if i % 5 == 0 else "" for i in range(400)}
    docs_df = samples.make_documents_df(
        spark,
        (
            (i, samples.make_text(i, 10 + i % 50) + word)
            for i, word in insult_by_id.items()
        ),
    )
    return docs_df, spark.createDataFrame(
        [(i, int(bool(word))) for i, word in insult_by_id.items()],
        "doc_id bigint, toxic int",
    )


def test_every_row_gets_a_probability(spark, folder):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in samples.read(folder)
    )
    for row in rows:
        assert 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)
        assert row.held_out == (
            None
            if row.doc_id is None
            else zlib.crc32(str(row.doc_id).encode()) % 4 == 2
        )


def test_held_out_precision_and_recall_meet_thresholds(spark, large_tables):
    labels = dict(samples.read(large_tables, "labels"))
    rows = queries.toxicity_scores(spark, large_tables).where("held_out").collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1])


def test_small_training_set_detects_most_toxic_documents(spark, large_tables):
    docs_df, labels_df = (
        queries.corpus(spark, large_tables, name) for name in ("documents", "labels")
    )
    is_train = labels_df["doc_id"] % 13 == 0
    scores_df = toxicity.score(
        docs_df, toxicity.train(docs_df, labels_df.where(is_train))
    )
    rows = scores_df.join(labels_df.where(~is_train), "doc_id").collect()
    confusion = Counter((row.toxic, row.score >= 0.3) for row in rows)
    assert confusion[1, 1] >= 0.75 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[0, 1])


def test_held_out_labels_do_not_leak_into_training(spark, tables, tmp_path):
    labels = samples.read(tables, "labels")
    flipped_labels = [
        (i, 1 - toxic if zlib.crc32(str(i).encode()) % 4 == 2 else toxic)
        for i, toxic in labels
    ]
    flipped_tables = samples.write_tables(
        tmp_path, documents=samples.read(tables), labels=flipped_labels
    )
    assert samples.count_rows(
        queries.toxicity_scores(spark, flipped_tables)
    ) == samples.count_rows(queries.toxicity_scores(spark, tables))


def test_subword_vectors_generalize_to_unseen_misspellings(spark, examples):
    texts = [
        f"{samples.make_text(900 + i, 20)} {word}"
        for i, word in enumerate([*MISSPELT_INSULTS, "", "hello"])
    ] + [None]
    scores = dict(
        toxicity.score(
            samples.make_documents_df(spark, enumerate(texts)),
            toxicity.train(*examples),
        ).collect()
    )
    assert [scores[i] >= 0.3 for i in range(6)] == [True] * 3 + [False] * 3


def test_respects_sample_and_vocabulary_size_limits(examples):
    assert toxicity._sample_examples(*examples, max_examples=50).count() == 50
    assert len(toxicity.train(*examples, max_subwords=20, steps=1).vectors) == 20
