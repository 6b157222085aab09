"""Naive reference implementations that share no code with the operators under test."""

import hashlib
import math
import re
import string
from collections import Counter, defaultdict

import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, n):
    return [tuple(items[i : i + n]) for i in range(len(items) - n + 1)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def backoff_scores(docs, order=3, backoff=0.4, corpus=None):
    """Yield (doc_id, n_words, n_unknown, log10_score) using n-gram counts from ``corpus``, or leave-one-out counts if it is None."""

    def count_ngrams(text):
        tokens = words(ascii_lower(text))
        return Counter(
            ngram for n in range(1, order + 1) for ngram in ngrams(tokens, n)
        ) + Counter({(): len(tokens)})

    counts = Counter()
    for _, text in docs if corpus is None else corpus:
        counts.update(count_ngrams(text))

    def score_ngram(ngram, held_out_counts):
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1)
        if counts[ngram] > held_out_counts[ngram]:
            return (counts[ngram] - held_out_counts[ngram]) / (
                counts[ngram[:-1]] - held_out_counts[ngram[:-1]]
            )
        return backoff * score_ngram(ngram[1:], held_out_counts)

    for doc_id, text in docs:
        tokens, held_out_counts = words(ascii_lower(text)), count_ngrams(
            text if corpus is None else ""
        )
        log_scores = [
            math.log10(
                score_ngram(
                    tuple(tokens[max(i - order + 1, 0) : i + 1]), held_out_counts
                )
            )
            for i in range(len(tokens))
        ]
        yield doc_id, len(tokens), sum(
            counts[(word,)] == held_out_counts[(word,)] for word in tokens
        ), sum(log_scores)


def remove_duplicate_spans(docs, window=50):
    """Yield (doc_id, all words, retained words), dropping windows that also occur under a smaller doc_id."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for ngram in ngrams(words(text), window) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in docs:
        tokens, duplicate_positions = words(text), set()
        for start, ngram in enumerate(ngrams(tokens, window)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                duplicate_positions.update(range(start, start + window))
        yield doc_id, tokens, [
            word for i, word in enumerate(tokens) if i not in duplicate_positions
        ]


def leaks(docs, items, window=10):
    """Yield (doc_id, n_words, contaminated word positions, matching benchmark item IDs) for each document."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize(text):
            for ngram in ngrams(tokens, min(window, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield doc_id, len(tokens), matched_positions, matched_item_ids - {None}


def quality_metrics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(ngrams(tokens, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams(tokens, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_known_secrets(text):
    """Return (kind, start, end) for each match of a known secret pattern, sorted by start offset."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def simhash(text):
    tokens = words(ascii_lower(text))
    shingles = ngrams(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits = "".join(f"{value:064b}" for value in hashes)
    return int(
        "".join(
            "01"[2 * bits[bit_index::64].count("1") > len(hashes)]
            for bit_index in range(64)
        ),
        2,
    )


def connected_components(nodes, are_adjacent):
    """Map each node to the frozenset of nodes in its connected component."""
    unvisited, components = set(nodes), {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbors = {node for node in unvisited if are_adjacent(member, node)}
            component += neighbors
            unvisited -= neighbors
        components |= dict.fromkeys(component, frozenset(component))
    return components


def near_duplicate_groups(docs, max_distance=2):
    """Return (doc_id, fingerprint, smallest doc_id in its near-duplicate group) for each document."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in docs]
    components = connected_components(
        (fingerprint for _, fingerprint in fingerprints),
        lambda a, b: (a ^ b).bit_count() <= max_distance,
    )
    doc_ids_by_component = defaultdict(set)
    for doc_id, fingerprint in fingerprints:
        doc_ids_by_component[components[fingerprint]].add(doc_id)
    return [
        (
            doc_id,
            fingerprint,
            min(doc_ids_by_component[components[fingerprint]] - {None}, default=None),
        )
        for doc_id, fingerprint in fingerprints
    ]
