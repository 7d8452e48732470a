"""Small edge-case corpora and brute-force reference implementations of the operators. All texts are synthetic."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from random import Random

import xxhash
from pyspark.sql import functions as F

from tests.support.compare import table

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n "),
    (None, "a row without an id"),
    (None, None),
    (903, "Ünï\u00a0CÖDE 語 \U0001f642 nul\x00byte\x0bvt\x1cfs"),
    (904, "a row that is there twice"),
    (904, "a row that is there twice"),
    (904, "another text under the same id"),
]
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """score n_words n_hit hits item_ids result key doc origin row_key ROW_KEY_ repeats kept_text n_removed id
    component_id fingerprint earlier_hits original document length piece ids offset sequence_id toxic rank licenses
    n_tokens payload digest first_id vector cell n_blocks node odd.name""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def corpus(spark, rows, schema=DOCS_SCHEMA):
    """Create a DataFrame from the rows, with extra columns to test for name collisions."""
    return table(spark, schema, *rows).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def random_text(seed, n_words, vocabulary=5000):
    rng = Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def remove_repeated_windows(texts, size):
    """Yield each text's words, excluding those in any window that occurs more than once in the corpus."""
    tokenized_texts = [split_words(text) for text in texts]
    counts = Counter(
        window for words in tokenized_texts for window in sliding_windows(words, size)
    )
    for words in tokenized_texts:
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, size))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def reference_simhash(text, shingle_size=4):
    words = split_words((text or "").translate(_LOWER))
    shingles = sliding_windows(words, min(shingle_size, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_components(values, max_distance):
    """Map each unsigned value to its connected component, linking values within the given Hamming distance."""
    components = {value: {value} for value in values}
    for a in components:
        for b in components:
            if (a ^ b).bit_count() <= max_distance and components[a] is not components[
                b
            ]:
                merged = components[a] | components[b]
                components.update(dict.fromkeys(merged, merged))
    return components


def reference_contamination(texts, items, window_size):
    """Yield each text's word count, matched word positions and sorted ids of matching benchmark items."""
    patterns = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for window in (
            sliding_windows(words, min(window_size, len(words))) if words else []
        ):
            patterns[window].add(item_id)
    sizes = set(map(len, patterns))
    for words in map(plain_words, texts):
        matches = [
            (start, ngram)
            for n in sizes
            for start, ngram in enumerate(sliding_windows(words, n))
            if ngram in patterns
        ]
        item_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in patterns[ngram]
            if item_id is not None
        }
        yield len(words), {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }, sorted(item_ids)


def brute_force_top_k(queries, candidates, k, exclude_self=True):
    """Yield (query id, rank, candidate id, score) for each query's top k by dot product. Both inputs map ids to vectors."""
    for query_id, query in queries.items():
        candidate_ids = [
            vec_id for vec_id in candidates if vec_id != query_id or not exclude_self
        ]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, candidates[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def sequence_lengths(rows):
    """Return the piece lengths for each sequence, asserting that offsets are contiguous and start at 0."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row["offset"], row["length"])):
        assert row["offset"] == sum(sequences[row["sequence_id"]])
        sequences[row["sequence_id"]].append(row["length"])
    return list(sequences.values())
