"""Filter out low-quality documents with a cascade of rules, using only built-in Spark expressions.

The rules follow Rae et al., "Scaling language models: methods, analysis and insights from training Gopher", 2021, but
omit the English-specific ones. The cascade short-circuits at the first rule that rejects a document, so it is cheapest
when rules are ordered by rejection rate per unit cost (Hellerstein and Stonebraker, "Predicate migration", 1993). Both
are estimated on a sample. Rule order never affects which documents are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    get,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from mapsheaf import runtime
from mapsheaf.functions.building import let
from mapsheaf.llm import documents
from mapsheaf.llm.expressions import total

SAMPLE_ROWS = 1000
REPEAT_WINDOW = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """A named predicate over ``text_metrics`` that rejects a document when true."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """The fraction of a sample that a rule rejects, and its evaluation time in seconds."""

    rule: Rule
    selectivity: float
    cost: float


BASE_RULES = (
    Rule("too_short", lambda m: m["n_words"] < 10),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 40 * m["n_lines"]),
    Rule("stuttering", lambda m: 100 * m["n_doubled_words"] > 40 * m["n_words"]),
    Rule(
        "odd_word_length",
        lambda m: let(
            m["word_chars"], lambda n: ~n.between(2 * m["n_words"], 15 * m["n_words"])
        ),
    ),
    Rule("shouting", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
)


def text_metrics(text: Column, words: Column) -> dict[str, Column]:
    """Return the metric expressions available to rules. Only the metrics that a rule references are evaluated.

    - n_words: words; word_chars: code points in those words; n_doubled_words: words equal to the previous word
    - n_repeat_words: words covered by a 5-gram that occurs more than once, including its first occurrence
    - n_symbols: characters in ``#*$%&|<>``; n_capitals: uppercase letters
    - n_lines: non-blank lines; n_dup_lines: non-blank lines that duplicate an earlier one
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
    }
    return {name: count.cast("bigint") for name, count in counts.items()}


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` documents and sort by rejection rate per unit cost, highest first."""
    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample = (
        docs.select(documents.text())
        .sample(fraction, seed=0)
        .withColumn("words", _words(col("text")))
    )
    sample = runtime.checkpoint(sample.repartition(2))
    metrics = text_metrics(col("text"), col("words"))

    def profile_predicate(predicate: Column) -> tuple[float, float]:
        rejection_rate_df = sample.select(avg(predicate.cast("int")))
        start_time = time.perf_counter()
        return rejection_rate_df.first()[0] or 0.0, time.perf_counter() - start_time

    overhead = min(profile_predicate(metrics["n_words"] < 0)[1] for _ in range(2))
    estimates = []
    for rule in rules:
        selectivity, seconds = profile_predicate(rule.rejects(metrics))
        # Apply a floor, since costs far below the fixed job overhead can't be measured.
        estimates.append(
            RuleEstimate(rule, selectivity, max(seconds - overhead, overhead / 10))
        )
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.selectivity / estimate.cost, estimate.cost),
    )


def order_rules_by_cost(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Return the rules in the cheapest evaluation order, estimated from a sample of ``docs``."""
    return [estimate.rule for estimate in profile_rules(docs, rules, sample_rows)]


def filter_by_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the documents that pass every rule, with all columns. Evaluation stops at the first failed rule."""
    text = documents.text()
    return docs.where(
        let(
            _words(text),
            lambda words: first_failed_rule(rules, text_metrics(text, words)),
        ).isNull()
    )


def report(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each document's doc_id, all ``text_metrics``, and ``rejected_by`` (the first failed rule, or null).

    Words are split on ASCII whitespace. A text with no words has all metrics equal to 0, so it fails ``too_short``.
    """
    text = documents.text()

    def build_metrics_struct(words: Column) -> Column:
        return struct(
            *(count.alias(name) for name, count in text_metrics(text, words).items())
        )

    # Spark doesn't push filters down through a generator, so filtering the report won't compute the metrics twice.
    metrics_df = docs.select(
        documents.doc_id(),
        inline_outer(transform(array(_words(text)), build_metrics_struct)),
    )
    return metrics_df.withColumn("rejected_by", first_failed_rule(rules, metrics_df))


def first_failed_rule(
    rules: Sequence[Rule], metrics: Mapping[str, Column] | DataFrame
) -> Column:
    """Return the name of the first rule that rejects the document, or null if all pass."""
    return coalesce(
        *(when(rule.rejects(metrics), rule.name) for rule in rules),
        lit(None).cast("string"),
    )


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _count_repeated_words(words: Column) -> Column:
    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # Count each n-gram's words only up to the start of the next; ``least`` ignores the null after the last one.
        return total(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
            )
        )

    def count_duplicate_words(ngrams: Column) -> Column:
        sorted_ngrams = sort_array(
            transform(
                ngrams, lambda ngram, i: struct(ngram.alias("text"), i.alias("start"))
            )
        )
        # Most texts have no duplicate n-grams, and a hash-based check detects that faster than sorting.
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            let(let(sorted_ngrams, find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    ngrams = transform(
        starts,
        lambda start: concat_ws(
            " ", *(words[start + i - 1] for i in range(REPEAT_WINDOW))
        ),
    )
    return when(
        size(words) > REPEAT_WINDOW, let(ngrams, count_duplicate_words)
    ).otherwise(0)
