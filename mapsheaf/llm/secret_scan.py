"""Detect and redact credentials using only built-in Spark expressions.

Regexes match secrets with known formats. Any other long token is scored by two character-level Markov models, one for
random strings and one for ordinary identifiers, and is flagged if it is substantially more likely under the first.
Scanning requires no shuffle.
"""

from __future__ import annotations

import codecs
import math
import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    get,
    initcap,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from mapsheaf.functions.building import let
from mapsheaf.llm import documents
from mapsheaf.llm.expressions import merged_spans, cumulative_sum


class SecretPattern(NamedTuple):
    """A regex for a known secret format.

    The secret is capture ``group`` of ``pattern``, which must be a suffix of the match. Values shorter than
    ``least_length`` are ignored.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 0


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{16,}={0,2}")
# Markov model states. State 0 represents both the start of a token and any character not listed here.
ALPHABET = string.ascii_letters + string.digits + "+/_-="
MASK = "[SECRET]"

_N_STATES = len(ALPHABET) + 1
# Pseudocount added to each state's observed transitions, distributed by the model's overall character frequencies.
_SMOOTHING = 10
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class MarkovScorer:
    """Scores tokens using the log-likelihood ratio (secret vs. identifier) of each state transition, in bits."""

    log_ratios: tuple[float, ...]
    threshold: float = 1.0

    def bits_per_character(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio divided by its length."""
        lookup_table = _array_literal(
            (round(ratio, 3) for ratio in self.log_ratios), "double"
        )
        bits = aggregate(
            _steps(token),
            lit(0.0),
            lambda acc, transition: acc + lookup_table[transition],
        )
        return try_divide(bits, length(token))


def train(samples: DataFrame, threshold: float = 1.0) -> MarkovScorer:
    """Fit both Markov models to the character transitions in ``samples`` (token, is_secret), ignoring null rows.

    Tokens scoring at least ``threshold`` bits per character count as secrets. A model with no samples is uniform.
    """
    transitions = samples.select(
        col("is_secret").cast("boolean"), explode(_steps(col("token"))).alias("step")
    ).dropna()
    counts = {label: [0] * _N_STATES**2 for label in (False, True)}
    for is_secret, transition, count in (
        transitions.groupBy("is_secret", "step").count().collect()
    ):
        counts[is_secret][transition] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return MarkovScorer(
        tuple(
            math.log2(p_secret / p_identifier) for p_secret, p_identifier in prob_pairs
        ),
        threshold,
    )


def build_training_samples(
    docs: DataFrame, sample_docs: int = 2000, max_phrases: int = 5000
) -> DataFrame:
    """Generate synthetic training samples (token, is_secret) from an unlabelled corpus.

    Takes up to ``max_phrases`` distinct word bigrams from about ``sample_docs`` documents, sampling both by hash. Each
    bigram is formatted in common identifier styles (negatives), and its digest in common key encodings (positives).
    """
    sample_modulus = max(docs.count() // sample_docs, 1)
    sampled_docs = docs.where(pmod(xxhash64(documents.identity()), sample_modulus) == 0)
    bigrams = regexp_extract_all(
        documents.text(), lit("(?<![A-Za-z])[A-Za-z]{2,40} [A-Za-z]{2,40}"), 0
    )
    phrases = sampled_docs.select(explode(bigrams).alias("phrase")).distinct()
    phrases = phrases.orderBy(xxhash64("phrase")).limit(max_phrases)

    phrase = col("phrase")
    digest = sha2("phrase", 256)
    base64 = F.base64(unhex(digest))
    numeric_suffix = pmod(F.hash(phrase), 2100).cast("string")
    identifiers = [
        *(translate(phrase, " ", separator) for separator in ("", "_", "-", "/")),
        translate(initcap(phrase), " ", ""),
        translate(upper(phrase), " ", "_"),
        translate(concat_ws(" ", phrase, numeric_suffix), " ", "-"),
    ]
    keys = [
        digest,
        upper(digest),
        base64,
        translate(base64, "+/=", "-_"),
        translate(upper(base64), "+/=", ""),
    ]
    labelled = [(token, False) for token in identifiers] + [
        (token, True) for token in keys
    ]
    rows = (
        struct(token.alias("token"), lit(is_secret).alias("is_secret"))
        for token, is_secret in labelled
    )
    return phrases.repartition(_TRAINING_TASKS).select(inline(array(*rows)))


def spans(text: Column, scorer: MarkovScorer, values_only: bool = False) -> Column:
    """Return the secrets in a text as (kind, start, end), sorted by start and then by ``SECRET_PATTERNS`` order.

    Offsets are zero-based code points with an exclusive end. Matches of one pattern are leftmost and non-overlapping,
    but different kinds may overlap. Tokens flagged by the scorer get the kind ``random``, unless they fully match a
    known pattern. A span covers the whole match, so an assignment starts at its keyword; with ``values_only`` it covers
    only the secret value.
    """
    known_format_regex = (
        "^(?:"
        + "|".join(spec.pattern for spec in SECRET_PATTERNS if not spec.group)
        + ")$"
    )

    def is_random(match: Column) -> Column:
        return ~match["value"].rlike(known_format_regex) & (
            scorer.bits_per_character(match["value"]) >= scorer.threshold
        )

    pattern_matches = [
        _find_matches(text, spec, rank, values_only)
        for rank, spec in enumerate(SECRET_PATTERNS)
    ]
    sorted_matches = sort_array(
        concat(
            *pattern_matches,
            F.filter(
                _find_matches(text, CANDIDATE_PATTERN, len(SECRET_PATTERNS)), is_random
            ),
        )
    )
    return transform(
        sorted_matches,
        lambda match: struct(
            *(match[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def find_secrets(docs: DataFrame, scorer: MarkovScorer) -> DataFrame:
    """Return each document's doc_id and the ``spans`` of its secrets (an empty array if it has none)."""
    return docs.select(
        documents.doc_id(), spans(documents.text(), scorer).alias("spans")
    )


def redact(docs: DataFrame, scorer: MarkovScorer, mask: str = MASK) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping secrets first. Null text stays null."""
    text = col("text").cast("string")

    def apply_mask(secret_spans: Column) -> Column:
        starts = array_prepend(secret_spans["end"], 0)
        ends = array_append(secret_spans["start"], length(text).cast("bigint"))
        # A fixed-width encoding allows slicing without scanning from the start of the text. Each slice is prefixed
        # with a byte order mark; otherwise the decoder would mistake a leading U+FEFF in the slice for one.
        return let(
            encode(text, "UTF-32"),
            lambda utf32: array_join(
                zip_with(
                    starts, ends, lambda start, end: _utf32_substring(utf32, start, end)
                ),
                mask,
            ),
        )

    secret_spans = let(spans(documents.text(), scorer, values_only=True), merged_spans)
    return docs.withColumn(
        "text",
        let(
            secret_spans,
            lambda arr: when(size(arr) > 0, apply_mask(arr)).otherwise(text),
        ),
    )


def _utf32_substring(utf32: Column, start: Column, end: Column) -> Column:
    code_units = substring(
        utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    return decode(concat(lit(codecs.BOM_UTF32_BE), code_units), "UTF-32")


def _find_matches(
    text: Column, spec: SecretPattern, rank: int, values_only: bool = False
) -> Column:
    """Find a pattern's matches. Spark doesn't return their offsets, so these are derived from match and gap lengths."""
    pattern = lit(spec.pattern)

    def build_match_struct(match: Column, end: Column) -> Column:
        value = regexp_extract(match, spec.pattern, spec.group) if spec.group else match
        sort_keys = (end - length(value if values_only else match)).alias("start"), lit(
            rank
        ).alias("rank")
        return struct(
            *sort_keys,
            end.alias("end"),
            lit(spec.kind).alias("kind"),
            value.alias("value"),
        )

    def add_offsets(raw_matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(raw_matches))
        ends = cumulative_sum(
            zip_with(gaps, raw_matches, lambda gap, match: length(gap) + length(match))
        )
        return zip_with(
            raw_matches,
            when(size(raw_matches) > 0, ends).otherwise(array()),
            build_match_struct,
        )

    matches = let(regexp_extract_all(text, pattern, 0), add_offsets)
    return F.filter(matches, lambda match: length(match["value"]) >= spec.least_length)


def _steps(token: Column) -> Column:
    """Encode a token as an array of indices into the flattened state transition matrix."""
    state_by_code = _array_literal(
        (ALPHABET.find(chr(code)) + 1 for code in range(128)), "int"
    )
    characters = array_remove(split(token, ""), "")
    states = transform(
        characters,
        lambda character: coalesce(get(state_by_code, F.ascii(character)), lit(0)),
    )

    def encode_transitions(state_ids: Column) -> Column:
        return transform(
            state_ids,
            lambda state, i: coalesce(get(state_ids, i - 1), lit(0)) * _N_STATES
            + state,
        )

    return let(states, encode_transitions)


def _array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one string, which is much faster to send to Spark than thousands of numbers."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _transition_probabilities(counts: list[int]) -> list[float]:
    """Return the smoothed probability of each transition, conditioned on its source state."""
    rows = [
        counts[start : start + _N_STATES] for start in range(0, len(counts), _N_STATES)
    ]
    priors = [
        (sum(column) + 1) / (sum(counts) + _N_STATES)
        for column in zip(*rows, strict=True)
    ]
    return [
        (count + _SMOOTHING * prior) / (sum(row) + _SMOOTHING)
        for row in rows
        for count, prior in zip(row, priors, strict=True)
    ]
