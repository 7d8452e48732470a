"""Byte-level BPE encoding from a tokenizer file. Words are deduplicated per chunk so each is encoded only once."""

from __future__ import annotations

import json
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from waybill.llm.arrays import offsets, concat_ranges, slice_by_size
from waybill.llm.words import encode_utf8

# The byte-level pre-tokenizer pattern. The atomic group only avoids backtracking; it does not change the matches.
_PRE_TOKEN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_BYTES_PER_CALL = 1 << 16


class ByteBpe(NamedTuple):
    """Produces the same token IDs as the `tokenizers` library for a given file, without adding special tokens."""

    definition: str
    engine: tiktoken.Encoding
    token_bytes: np.ndarray
    begins_word: np.ndarray
    marker: bytes

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a `tokenizers` JSON file. Requires plain byte-level BPE, IDs in merge order and a special token."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not _is_plain_byte_bpe(config):
            raise ValueError(
                f"{path} is not a plain byte-level BPE tokenizer with a special token"
            )
        non_printable = sorted(set(range(256)) - set(_PRINTABLE))
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = {
            token: rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_ids
        }
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        engine = tiktoken.Encoding(
            "byte-bpe",
            pat_str=_PRE_TOKEN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        token_to_id = ranks | {
            token.encode(): token_id for token, token_id in special_ids.items()
        }
        token_bytes = np.zeros(engine.n_vocab, np.int32)
        token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        begins_word = np.ones(256, bool)
        begins_word[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in special_ids]
        ] = False
        return cls(
            definition,
            engine,
            token_bytes,
            begins_word,
            next(iter(special_ids)).encode(),
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `eos_id` after each text, and the offsets of each text's IDs."""
        # Split at the special token prefixed to each text and before word-initial spaces; no token crosses either.
        prefixed = [self.marker + text for text in encode_utf8(texts)]
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        text_bounds = offsets(list(map(len, prefixed)))
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        split_points = np.sort(
            np.concatenate([spaces[self.begins_word[data[spaces + 1]]], text_bounds]),
            kind="stable",
        )
        buffers = [None, pa.py_buffer(split_points), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(split_points) - 1, buffers
        ).dictionary_encode()

        distinct_ids, distinct_bounds = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        token_counts = np.diff(distinct_bounds)[word_indices]
        ids = distinct_ids[concat_ranges(distinct_bounds[word_indices], token_counts)]
        bounds = offsets(token_counts)[np.searchsorted(split_points, text_bounds)]
        # Each text's leading marker becomes the EOS token of the previous text.
        ids[bounds[:-1]] = eos_id
        return np.roll(ids, -1), bounds

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode contiguously stored words, returning their token IDs and the offsets of each word's IDs."""
        _, bounds, data = words.buffers()
        bounds = np.frombuffer(bounds, np.int64, len(words) + 1)
        chunks = (
            data[bounds[part.start] : bounds[part.stop]]
            for part in slice_by_size(np.diff(bounds), _BYTES_PER_CALL)
        )
        ids = np.concatenate(
            [self._encode_text(str(chunk, "utf-8")) for chunk in chunks]
        )
        return ids, np.searchsorted(offsets(self.token_bytes[ids]), bounds)

    def _encode_text(self, text: str) -> np.ndarray:
        try:
            return self.engine.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex fails on a million consecutive whitespace characters, so fall back to `tokenizers`.
            return np.array(
                Tokenizer.from_str(self.definition)
                .encode(text, add_special_tokens=False)
                .ids,
                np.uint32,
            )


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or "merges" not in model
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return bool(config["added_tokens"]) and merge_ids == sorted(merge_ids)
