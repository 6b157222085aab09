import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mapsheaf.llm import packing, queries, tokens
from tests.llm import samples


def get_tokenizer_path(name=queries.TOKENIZER_FILE) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(get_tokenizer_path()))


def count_sequences(rows, capacity) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_packs_all_pieces_with_minimal_padding(spark, folder, tokenizer):
    expected = Counter()
    for doc_id, text in samples.read(folder):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected[
                doc_id,
                piece,
                start,
                len(chunk := ids[start : start + 4096]),
                zlib.crc32(chunk),
            ] += 1
    rows = queries.packed_pieces(spark, folder).collect()
    assert Counter(row[:5] for row in rows) == expected
    assert (
        count_sequences(rows, 4096)
        <= 1.005 * sum(row.length for row in rows) / 4096 + 1
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\n'sSΣ́\xa0")),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoder = tokens.shared_encoder(get_tokenizer_path().read_text())
    assert encoder.by_word
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder(pa.array(texts).cast(pa.binary())).to_pylist() == expected


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_handles_full_cache_and_significant_whitespace(monkeypatch, name):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 2000)
    encoder = tokens.Encoder(get_tokenizer_path(name).read_text())
    reference = Tokenizer.from_file(str(get_tokenizer_path(name)))
    for text in (f" {samples.make_text(seed, 300)}\n\n" for seed in range(5)):
        assert encoder(pa.array([text.encode()])).to_pylist() == [
            reference.encode(text, add_special_tokens=False).ids
        ]


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    packer = packing.BestFitPacker(12, max_open_bins)
    free_space = {}
    n_bins = 0
    for length in lengths:
        bin_id = min(
            (bin_id for bin_id in free_space if free_space[bin_id] >= length),
            key=free_space.get,
            default=n_bins,
        )
        if bin_id == n_bins:
            n_bins += 1
            if len(free_space) == max_open_bins and length < 12:
                del free_space[min(free_space, key=free_space.get)]
        remaining = free_space.pop(bin_id, 12)
        assert packer.place(length) == (bin_id, 12 - remaining)
        if remaining > length:
            free_space[bin_id] = remaining - length
        assert packer.n_open == len(free_space) <= max_open_bins


def test_multi_stream_packing_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    rows = (
        [(i, rng.randint(1, 100), "x") for i in range(2000)]
        + [(7, 30, "x")] * 1000
        + [(None, None, None)]
    )
    pieces_df = spark.createDataFrame(rows, "doc_id bigint, length int, offset string")
    single_partition_rows, multi_partition_rows = (
        packing.pack(pieces_df.repartition(n), 100, 64, pieces_per_stream=700).collect()
        for n in (1, 5)
    )
    assert len(single_partition_rows) == len(rows) and Counter(
        single_partition_rows
    ) == Counter(multi_partition_rows)

    unbounded_packer = packing.BestFitPacker(100, open_bins=len(rows))
    for length in sorted((length or 0 for _, length, _ in rows), reverse=True):
        unbounded_packer.place(length)
    assert count_sequences(single_partition_rows, 100) <= 1.03 * unbounded_packer.n_bins


def test_assembled_sequences_contain_piece_token_ids(spark):
    docs_df = samples.make_documents_df(
        spark, ((i, samples.make_text(i, i)) for i in range(30))
    )
    packed_df = packing.pack(
        packing.tokenize_and_split(docs_df, get_tokenizer_path(), 32, end_id=1), 32
    )
    sequences_by_id = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id
