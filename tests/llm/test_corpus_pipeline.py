from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from mapsheaf.llm import quality, queries
from tests.llm import by_hand, samples


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    stage_dfs = [queries.table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], folder).write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, decontaminated, masked = (
        samples.count_rows(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    accepted_df = quality.report(stage_dfs[0], quality.RULES).where(
        "rejected_by IS NULL"
    )
    assert filtered <= raw and samples.count_rows(
        stage_dfs[1], "doc_id"
    ) == samples.count_rows(accepted_df, "doc_id")

    min_doc_ids = {
        fingerprint: min_doc_id
        for _, fingerprint, min_doc_id in by_hand.near_duplicate_groups(list(filtered))
    }
    groups = set(
        by_hand.connected_components(
            min_doc_ids, lambda a, b: (a ^ b).bit_count() <= 2
        ).values()
    )
    assert deduplicated <= filtered
    assert samples.count_rows(stage_dfs[2], "doc_id") == Counter(
        (min_doc_ids[min(group)],) for group in groups
    )

    contamination = by_hand.leaks(deduplicated, samples.read(folder, "benchmark"))
    assert decontaminated == Counter(
        doc
        for doc, (_, _, matched_positions, _) in zip(
            deduplicated, contamination, strict=True
        )
        if not matched_positions
    )

    assert samples.count_rows(stage_dfs[4], "doc_id") == samples.count_rows(
        stage_dfs[3], "doc_id"
    )
    assert not any(by_hand.find_known_secrets(text) for _, text in masked)
    assert all(
        doc in masked
        for doc in decontaminated
        if not by_hand.find_known_secrets(doc[1])
    )

    assert samples.count_rows(
        stage_dfs[5].where("piece = 0"), "doc_id"
    ) == samples.count_rows(stage_dfs[4], "doc_id")


def test_run_packs_documents_that_pass_all_stages(spark, tmp_path):
    valid_text = samples.make_text(1, 3000)
    contaminated_text = samples.make_text(2, 40)
    # These are dummy credentials for the test.
    text_with_secret, masked_text = (
        f"{samples.make_text(3, 30)} token={value}"
        for value in ("0123456789abcdef", "[SECRET]")
    )
    texts = [
        valid_text,
        valid_text.upper(),
        valid_text.capitalize(),
        None,
        contaminated_text,
        text_with_secret,
    ]
    folder = samples.write_tables(
        tmp_path,
        documents=list(enumerate(texts)),
        benchmark=[(1, samples.make_text(2, 10))],
    )
    expected_df = corpus_pipeline.pack_sequences(
        spark,
        samples.make_documents_df(spark, [(0, valid_text), (5, masked_text)]),
        folder,
    )
    assert samples.count_rows(corpus_pipeline.run(spark, folder)) == samples.count_rows(
        expected_df
    )


def test_each_stage_handles_raw_edge_case_rows(spark, odd_tables):
    docs_df = queries.table(spark, odd_tables, "documents")
    rows = samples.read(odd_tables)
    doc_ids_by_stage = {
        name: samples.count_rows(stage(spark, docs_df, odd_tables), "doc_id")
        for name, stage in corpus_pipeline.STAGES
    }
    contamination = by_hand.leaks(rows, samples.read(odd_tables, "benchmark"))
    assert doc_ids_by_stage["benchmark_decontamination"] == Counter(
        (doc_id,)
        for doc_id, _, matched_positions, _ in contamination
        if not matched_positions
    )
    assert set(doc_ids_by_stage["simhash_near_dedup"]) == {
        (min_doc_id,) for *_, min_doc_id in by_hand.near_duplicate_groups(rows)
    }
    assert (
        doc_ids_by_stage["secret_scans"]
        == samples.count_rows(docs_df, "doc_id")
        <= doc_ids_by_stage["best_fit_packing"]
    )


def test_masking_keeps_n_chars_consistent_with_text(spark, tables):
    masked_df = corpus_pipeline.mask_secrets(
        spark, queries.table(spark, tables, "documents"), tables
    )
    assert all(row.n_chars == len(row.text) for row in masked_df.collect())


def test_run_resumes_from_failed_stage(spark, odd_tables, tmp_path, monkeypatch):
    calls = []

    def drop_null_ids(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id IS NOT NULL")

    def fail_once(spark, docs, sf_dir):
        calls.append("second")
        return (
            docs.where(raise_error("stopped").isNull())
            if calls.count("second") == 1
            else docs
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_null_ids), ("second", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, odd_tables, str(tmp_path))
    expected = samples.count_rows(
        queries.table(spark, odd_tables, "documents").where("doc_id IS NOT NULL")
    )
    for _ in range(2):
        assert (
            samples.count_rows(corpus_pipeline.run(spark, odd_tables, str(tmp_path)))
            == expected
        )
    assert calls == ["first", "second", "second"]


def test_run_returns_no_rows_for_empty_input(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()
