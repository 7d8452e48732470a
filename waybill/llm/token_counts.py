"""Count unigram-model tokens, running the Viterbi forward pass once per distinct pre-token prefix.

Each task builds a trie of the distinct pre-tokens in a chunk of texts. The best segmentation of a prefix does not depend
on what follows it, so it is computed once per trie node, and a pre-token's terminal node holds its token count.
The trie is built and scored level by level. No shuffle is required.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from waybill.functions.columns import named
from waybill.llm.arrays import changes, list_offsets, offsets, concat_ranges
from waybill.llm.frames import with_struct_fields, make_text_udf

WORD_START = "▁"

_RESULT_SCHEMA = "n_pretokens bigint, n_tokens bigint, log_probability double"
_CHUNK_BYTES = 4 << 20
# Costs are fixed-point integers at this scale, so sums and ties do not depend on the order of addition.
_UNITS_PER_NAT = 1 << 20
# An out-of-vocabulary character costs this many nats more than the rarest piece and produces one token per byte.
_UNKNOWN_PENALTY = 10
_UTF8_LENGTH_BOUNDARIES = [0, 0x80, 0x800, 0x10000]
_CODE_POINT_BITS = 21
# Prefixes are rarely shared beyond this depth, so longer pre-tokens are scored individually.
_TRIE_DEPTH = 128
# Scores pack the cost into the high bits and the token count into the low bits, so ties favour fewer tokens.
_COUNT_BITS = 10


class UnigramVocabulary(NamedTuple):
    """Vocabulary pieces and their costs, plus a trie of the pieces in which `edges[n]` leads to node `n + 1`."""

    costs: dict[str, int]
    unknown_cost: int
    longest: int
    edges: np.ndarray
    node_scores: np.ndarray

    @classmethod
    def from_scores(cls, log_probabilities: Mapping[str, float]) -> UnigramVocabulary:
        """Build a vocabulary from the natural logarithm of each piece's probability."""
        costs = {
            piece: round(-score * _UNITS_PER_NAT)
            for piece, score in log_probabilities.items()
            if piece
        }
        if not costs or min(costs.values()) < 0:
            raise ValueError(
                "a vocabulary needs pieces, and no probability can exceed 1"
            )
        prefixes = {
            piece[:length] for piece in costs for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        edges = [
            nodes[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in nodes
            if prefix
        ]
        scores = [
            costs[prefix] << _COUNT_BITS | 1 if prefix in costs else 0
            for prefix in nodes
        ]
        unknown_cost = max(costs.values()) + _UNKNOWN_PENALTY * _UNITS_PER_NAT
        return cls(
            costs, unknown_cost, max(map(len, costs)), np.array(edges), np.array(scores)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load a vocabulary from a SentencePiece model, excluding special pieces.

        Unigram scores are used directly. A BPE model only ranks its pieces, so probabilities are derived from the ranks
        using Zipf's law. The resulting counts approximate the BPE tokenizer's but may not match exactly.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = [model.get_score(piece_id) for piece_id in piece_ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(piece_ids) + 1))
            scores = [
                -math.log(rank * harmonic_sum) for rank in range(1, len(piece_ids) + 1)
            ]
        return cls.from_scores(dict(zip(map(model.id_to_piece, piece_ids), scores)))

    def follow(self, nodes: np.ndarray | int, code_points: np.ndarray) -> np.ndarray:
        """Return each node's child for the corresponding code point, or 0 if the trie has no such edge."""
        edge_keys = nodes << _CODE_POINT_BITS | code_points
        indices = np.searchsorted(self.edges[:-1], edge_keys)
        return np.where(self.edges[indices] == edge_keys, indices + 1, 0)


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_pretokens`, plus the `n_tokens` and `log_probability` of each text's most likely segmentation.

    A pre-token begins at the start of the text and at every space (U+2581 in the vocabulary). Out-of-vocabulary
    characters fall back to UTF-8 bytes. Ties between segmentations are broken by fewest tokens.

    Null and empty texts get 0 in every result column. Long texts and words are not truncated, and duplicate rows get
    identical results. Empty input produces empty output, and result columns overwrite input columns of the same name.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    return with_struct_fields(
        docs,
        make_text_udf(
            partial(_count, broadcast_vocabulary), _RESULT_SCHEMA, _CHUNK_BYTES
        )(named(text_column)),
    )


def _count(sent: Broadcast, texts: pa.Array) -> list[np.ndarray]:
    vocabulary = UnigramVocabulary(*sent.value)
    is_nonempty = pc.binary_length(texts).to_numpy() > 0
    pretokens = pc.split_pattern(
        pc.replace_substring(texts.filter(is_nonempty), WORD_START, " "), " "
    )
    bounds = list_offsets(pretokens)[offsets(is_nonempty)]
    words = pretokens.flatten().dictionary_encode()

    order = pc.sort_indices(words.dictionary).to_numpy()
    is_short = pc.utf8_length(words.dictionary).to_numpy()[order] < _TRIE_DEPTH
    costs_and_counts = np.empty((2, len(order)), np.int64)
    scores = _terminal_scores(vocabulary, words.dictionary.take(order[is_short]))
    costs_and_counts[:, order[is_short]] = np.divmod(scores, 1 << _COUNT_BITS)
    for word_id in order[~is_short]:
        costs_and_counts[:, word_id] = _path_score(
            vocabulary, WORD_START + words.dictionary[word_id].as_py()
        )

    costs, counts = (
        np.diff(offsets(values[words.indices.to_numpy()])[bounds])
        for values in costs_and_counts
    )
    return [np.diff(bounds), counts, -costs / _UNITS_PER_NAT]


def _terminal_scores(vocabulary: UnigramVocabulary, words: pa.Array) -> np.ndarray:
    """Return the final forward score of each word, prefixed with `WORD_START`. `words` must be sorted and distinct."""
    joined_words = "".join(WORD_START + word for word in words.to_pylist())
    code_points = np.frombuffer(joined_words.encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    bounds = offsets(pc.utf8_length(words).to_numpy() + 1)
    terminal_scores = np.empty(len(words), np.int64)

    # Per-level state: the active words, their positions in `code_points`, their trie nodes, and each node's score.
    active_words = np.arange(len(words))
    positions = bounds[:-1]
    nodes = np.zeros(len(words), int)
    forward_scores = np.zeros(1, int)
    # Partial piece matches: the word trie node, the vocabulary trie node, and the score before the piece starts.
    match_nodes, vocab_nodes, start_scores = np.empty((3, 0), np.int64)
    while len(active_words):
        # Sorted words with a common prefix are adjacent, so a new node starts wherever the prefix changes.
        is_new_node = changes(nodes, code_points[positions])
        parents = nodes[is_new_node]
        edge_labels = code_points[positions[is_new_node]]
        nodes = np.cumsum(is_new_node) - 1
        children = np.arange(len(parents))

        match_counts = np.bincount(match_nodes, minlength=len(forward_scores))
        parent_matches = concat_ranges(
            offsets(match_counts)[parents], match_counts[parents]
        )
        match_children = np.repeat(children, match_counts[parents])
        new_vocab_nodes = vocabulary.follow(0, edge_labels)
        match_nodes = np.concatenate([children, match_children])
        vocab_nodes = np.concatenate(
            [
                new_vocab_nodes,
                vocabulary.follow(
                    vocab_nodes[parent_matches], edge_labels[match_children]
                ),
            ]
        )
        start_scores = np.concatenate(
            [forward_scores[parents], start_scores[parent_matches]]
        )
        active_matches = np.flatnonzero(vocab_nodes)
        active_matches = active_matches[
            np.argsort(match_nodes[active_matches], kind="stable")
        ]
        match_nodes = match_nodes[active_matches]
        vocab_nodes = vocab_nodes[active_matches]
        start_scores = start_scores[active_matches]

        byte_fallback_scores = vocabulary.unknown_cost << _COUNT_BITS | np.searchsorted(
            _UTF8_LENGTH_BOUNDARIES, edge_labels, "right"
        )
        forward_scores = forward_scores[parents] + byte_fallback_scores
        piece_scores = vocabulary.node_scores[vocab_nodes]
        full_matches = np.flatnonzero(piece_scores)
        np.minimum.at(
            forward_scores,
            match_nodes[full_matches],
            start_scores[full_matches] + piece_scores[full_matches],
        )

        is_word_end = positions + 1 == bounds[active_words + 1]
        terminal_scores[active_words[is_word_end]] = forward_scores[nodes[is_word_end]]
        active_words = active_words[~is_word_end]
        positions = positions[~is_word_end] + 1
        nodes = nodes[~is_word_end]
    return terminal_scores


def _path_score(vocabulary: UnigramVocabulary, word: str) -> tuple[int, int]:
    """Return the cost and token count of one pre-token, limiting the score history to the maximum piece length."""
    recent_scores = deque([(0, 0)], vocabulary.longest)
    for end, char in enumerate(word, 1):
        best_score = recent_scores[0][0] + vocabulary.unknown_cost, recent_scores[0][
            1
        ] + len(char.encode())
        for length, (cost, count) in enumerate(recent_scores, 1):
            if (
                piece_cost := vocabulary.costs.get(word[end - length : end])
            ) is not None:
                best_score = min(best_score, (cost + piece_cost, count + 1))
        recent_scores.appendleft(best_score)
    return recent_scores[0]
