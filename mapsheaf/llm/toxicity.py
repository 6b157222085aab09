"""A bag-of-subwords toxicity classifier.

See Joulin, Grave, Bojanowski and Mikolov, "Bag of tricks for efficient text classification", 2016.

A text is represented by the mean embedding of its words and their character n-grams, and a linear softmax layer maps
that mean to a probability. The embeddings and the softmax layer are trained jointly. A misspelling not seen in training
still shares most of its n-grams, and therefore their embeddings, with the intended word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
)

from mapsheaf import runtime
from mapsheaf.functions.building import let
from mapsheaf.kernels import ragged
from mapsheaf.llm import documents

NGRAM_SIZES = range(3, 8)
BUCKET_BITS = 23
# A subword gets an embedding if its G statistic against the label is significant at p = 1e-5.
MIN_EVIDENCE = 19.5
# G grows with sample size, so rare insults can't reach that in small samples. Cap it at this much per toxic example.
EVIDENCE_PER_EXAMPLE = 0.2
LEARNING_RATE, PENALTY = 0.03, 0.5

_CHUNK_BYTES = 1 << 18
_SHINGLE_SIZE = 5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lookup table of word characters by ASCII code. The last entry covers all non-ASCII characters.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(128)] + [True])
# Frequencies are expressed per this many subwords, which keeps the embeddings near unit length.
_SCALE = 1000.0


class SubwordMatrix(NamedTuple):
    """A sparse COO matrix: ``share`` is the scaled frequency of vocabulary subword ``row`` in text ``owner``."""

    owner: np.ndarray
    row: np.ndarray
    share: np.ndarray


@dataclass(frozen=True)
class SubwordClassifier:
    """Embeddings (``vectors``) for the selected subword hash ``buckets``, and a softmax layer over their mean."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: SubwordMatrix, n_texts: int) -> np.ndarray:
        # Averaging is linear, so the embeddings can be multiplied by the softmax weights first.
        subword_logits = (self.vectors @ self.weights).T
        sums = [
            np.bincount(
                features.owner, class_logits[features.row] * features.share, n_texts
            )
            for class_logits in subword_logits
        ]
        logits = np.stack(sums, axis=1) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_subwords: int = 2048,
    dimensions: int = 16,
    steps: int = 300,
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 1 or 0 in ``labels`` (doc_id, toxic).

    At most ``max_examples`` labelled ids are sampled by hash. Spark selects up to ``max_subwords`` subwords that are
    most predictive of the label; all others have a zero embedding. These two limits bound the data collected to the
    driver. Null ids and labels are ignored, exact duplicates and most near duplicates count once, and an id with both
    labels is treated as toxic. With no training examples, every text scores 0.5.
    """
    runtime.ship_package(docs.sparkSession)
    examples_df, metrics = runtime.checkpoint_with(
        _sample_examples(docs, labels, max_examples),
        n_toxic=count_if("toxic"),
        n_clean=count_if(~col("toxic")),
    )
    buckets = _select_features(
        examples_df, metrics["n_toxic"], metrics["n_clean"], max_subwords
    )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, features in _vectorize_batches(batches, buckets):
            offsets = ragged.offsets(np.bincount(features.owner, minlength=len(chunk)))
            vocab_indices, frequencies = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (features.row, features.share)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "toxic": chunk["toxic"],
                    "rows": vocab_indices,
                    "shares": frequencies,
                }
            )

    features_df = examples_df.mapInArrow(
        vectorize, "key bigint, toxic boolean, rows array<int>, shares array<float>"
    )
    sample = features_df.toArrow().sort_by("key")
    vocab_indices, frequencies = (
        sample[name].combine_chunks() for name in ("rows", "shares")
    )
    features = SubwordMatrix(
        *(
            values.to_numpy()
            for values in (
                vocab_indices.value_parent_indices(),
                vocab_indices.flatten(),
                frequencies.flatten(),
            )
        )
    )
    return _fit_classifier(
        buckets, features, sample["toxic"].to_numpy().astype(int), dimensions, steps
    )


def score(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return each document's doc_id and ``score``, the probability that it is toxic, which depends only on its text.

    A text with no words, or with no subwords in the model's vocabulary, gets the model's prior for such texts.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, features in _vectorize_batches(batches, model.buckets):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": model.probabilities(features, len(chunk))[:, 1],
                }
            )

    runtime.ship_package(docs.sparkSession)
    return docs.select(documents.doc_id(), documents.utf8_bytes()).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    sampled_labels_df = (
        labels.select(documents.doc_id(), col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts_df = docs.select(documents.doc_id(), documents.text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = texts_df.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    # A large cluster of near duplicates would make all its subwords look predictive. Most members share each min-hash,
    # so deduplicate on that.
    for seed in range(2):
        sample_df = sample_df.groupBy("toxic", _min_hash(seed)).agg(
            F.max("text").alias("text")
        )
    return sample_df.select(
        xxhash64("text", "toxic").alias("key"), "toxic", documents.utf8_bytes()
    )


def _min_hash(seed: int) -> Column:
    def min_shingle_hash(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - (_SHINGLE_SIZE - 1), lit(1)))
        return array_min(
            transform(
                starts,
                lambda start: xxhash64(F.slice(words, start, _SHINGLE_SIZE), lit(seed)),
            )
        )

    return let(split("text", " "), min_shingle_hash)


def _select_features(
    examples_df: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> np.ndarray:
    """Return the hash buckets of the subwords most significantly overrepresented in toxic texts, by G-test."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(2 << BUCKET_BITS, np.int32)
        for chunk in documents.chunks(batches, _CHUNK_BYTES):
            text_offsets, subwords = _extract_subwords(chunk["text"])
            char_to_text = ragged.owners(np.diff(text_offsets))
            pairs = np.sort(
                np.concatenate(
                    [
                        char_to_text[positions] << BUCKET_BITS | buckets
                        for positions, buckets in subwords
                    ]
                )
            )
            text_indices, bucket_ids = np.divmod(
                pairs[ragged.run_start_mask(pairs)], 1 << BUCKET_BITS
            )
            np.add.at(
                doc_counts,
                2 * bucket_ids
                + chunk["toxic"].to_numpy(zero_copy_only=False)[text_indices],
                np.int32(1),
            )
        clean_counts = doc_counts[0::2]
        toxic_counts = doc_counts[1::2]
        used_buckets = np.flatnonzero(np.logical_or(clean_counts, toxic_counts))
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "clean": clean_counts[used_buckets],
                "toxic": toxic_counts[used_buckets],
            }
        )

    counts_df = examples_df.mapInArrow(
        count_document_frequencies, "bucket bigint, clean int, toxic int"
    )
    counts_df = counts_df.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    doc_fraction = (col("clean") + col("toxic")) / max(n_clean + n_toxic, 1)
    contingency_cells = [
        (col("toxic"), n_toxic * doc_fraction),
        (n_toxic - col("toxic"), n_toxic * (1 - doc_fraction)),
    ]
    contingency_cells += [
        (col("clean"), n_clean * doc_fraction),
        (n_clean - col("clean"), n_clean * (1 - doc_fraction)),
    ]
    g_statistic = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    threshold = min(MIN_EVIDENCE, EVIDENCE_PER_EXAMPLE * n_toxic)
    candidates_df = counts_df.where(col("toxic") > n_toxic * doc_fraction).select(
        "bucket", g_statistic.alias("evidence")
    )
    top_rows = candidates_df.orderBy(desc("evidence"), "bucket").take(max_features)
    return np.array(
        [row.bucket for row in top_rows if row.evidence >= threshold], np.int64
    )


def _extract_subwords(
    texts: pa.BinaryArray,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the offsets of the concatenated texts, and (positions, buckets) for each n-gram size and for whole words.

    Words are lowercased runs of letters and digits. An n-gram may include the boundary at either end of its word.
    """
    lowercased = [
        " " + text.decode(errors="replace").lower() for text in texts.to_pylist()
    ]
    codes = np.frombuffer(
        "".join([*lowercased, " " * NGRAM_SIZES.stop]).encode("utf-32-le"), np.uint32
    )
    in_word = _IS_WORD_CHAR.take(codes, mode="clip")
    codes, length = (codes * in_word + 1) * _HASH_MULTIPLIER, len(
        codes
    ) - NGRAM_SIZES.stop
    codes ^= codes >> 15

    def iter_subwords() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = codes[:length] * _HASH_MULTIPLIER + codes[1 : length + 1]
        is_valid_ngram = np.ones(length, bool)
        for n in NGRAM_SIZES:
            hashes = (hashes ^ hashes >> 13) * _HASH_MULTIPLIER + codes[
                n - 1 : n - 1 + length
            ]
            is_valid_ngram &= in_word[n - 2 : n - 2 + length]
            positions = np.flatnonzero(is_valid_ngram)
            yield positions, _hash_to_bucket(hashes[positions])
            if n == NGRAM_SIZES.start:
                word_starts = np.flatnonzero(~in_word[positions])
                yield positions[word_starts], _hash_to_bucket(
                    np.add.reduceat(
                        hashes[positions] ** 2, word_starts, dtype=np.uint32
                    )
                )

    return ragged.offsets(np.array([len(text) for text in lowercased])), iter_subwords()


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes * _HASH_MULTIPLIER >> (32 - BUCKET_BITS)


def _vectorize_batches(
    batches: Iterator[pa.RecordBatch], buckets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, SubwordMatrix]]:
    in_vocab = np.zeros(1 << BUCKET_BITS, bool)
    in_vocab[buckets] = True
    bucket_order = np.argsort(buckets).astype(np.int32)
    for chunk in documents.chunks(batches, _CHUNK_BYTES):
        text_offsets, subwords = _extract_subwords(chunk["text"])
        n_subwords, pairs = 0, []
        for positions, subword_buckets in subwords:
            n_subwords += np.diff(np.searchsorted(positions, text_offsets))
            matches = np.flatnonzero(in_vocab.take(subword_buckets))
            pairs.append(
                (np.searchsorted(text_offsets, positions[matches], "right") - 1)
                << BUCKET_BITS
                | subword_buckets[matches]
            )
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        text_indices, bucket_ids = np.divmod(pairs, 1 << BUCKET_BITS)
        vocab_indices = bucket_order[
            np.searchsorted(buckets, bucket_ids, sorter=bucket_order)
        ]
        yield chunk, SubwordMatrix(
            text_indices,
            vocab_indices,
            (_SCALE * counts / n_subwords[text_indices]).astype(np.float32),
        )


def _fit_classifier(
    buckets: np.ndarray,
    features: SubwordMatrix,
    labels: np.ndarray,
    dimensions: int,
    steps: int,
) -> SubwordClassifier:
    """Minimize cross-entropy with Adam, penalizing each embedding's norm to suppress spuriously correlated subwords."""
    rng = np.random.default_rng(0)
    n_examples = len(labels)
    model = SubwordClassifier(
        buckets,
        np.zeros((len(buckets), dimensions)),
        rng.normal(0, 1 / dimensions, (dimensions, 2)),
        np.zeros(2),
    )
    parameters = (model.vectors, model.weights, model.bias)
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        errors = model.probabilities(features, n_examples) - np.eye(2)[labels]
        subword_gradients = np.stack(
            [
                np.bincount(
                    features.row, e[features.owner] * features.share, len(buckets)
                )
                for e in errors.T
            ],
            axis=1,
        )
        norms = np.linalg.norm(model.vectors, axis=1, keepdims=True)
        gradients = (
            subword_gradients @ model.weights.T
            + PENALTY * model.vectors / (norms + 0.1),
            model.vectors.T @ subword_gradients + PENALTY * model.weights,
            errors.sum(axis=0),
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= (
                LEARNING_RATE
                * (first_moment / (1 - 0.9**step))
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
    return model
