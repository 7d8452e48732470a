"""Vectorized tokenization and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from waybill.llm.arrays import offsets, row_indices, runs


def _build_ascii_table(word_chars: set[str]) -> bytes:
    return bytes(code > 127 or chr(code) in word_chars for code in range(256))


# Lookup tables marking the bytes that are word characters. Non-ASCII bytes always are.
NOT_SPACE = _build_ascii_table(set(map(chr, range(128))) - set(string.whitespace))
ALPHANUMERIC = _build_ascii_table(set(string.ascii_letters + string.digits))

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_VECTOR_HASH_BYTES = 32


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode non-null texts as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    for _ in range(2):
        values = values * np.uint64(_HASH_MULTIPLIER)
        values ^= values >> np.uint64(32)
    return values


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute a rolling hash of the `size` items starting at each position. Windows past the end are truncated."""
    weights = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER, np.uint64))
    inverses = np.cumprod(
        np.full(len(hashes), pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.cumsum(np.pad(hashes * weights, (1, size - 1)))
    return mix64((prefix_sums[size:] - prefix_sums[:-size]) * inverses)


class HashIndex:
    """A static set of hashes, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        bits = len(self.hashes).bit_length() + 6
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the matches in `hashes`, and their corresponding indices in `self.hashes`."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        indices = np.searchsorted(self.hashes[:-1], hashes[candidates])
        is_match = self.hashes[indices] == hashes[candidates]
        return candidates[is_match], indices[is_match]

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask for `hashes`."""
        mask = np.zeros(len(hashes), bool)
        mask[self.find(hashes)[0]] = True
        return mask


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word `n` is `data[starts[n]:ends[n]]`, and text `t` has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes) -> None:
        # A space separates the texts, and the padding lets `hashes` read eight bytes from any offset.
        self.data = b" ".join([b"", *texts, b" " * 8])
        self.text_starts = 1 + offsets([len(text) + 1 for text in texts])
        self.in_word = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text containing each word."""
        return row_indices(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def count_by_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def starts_window(self, size: int) -> np.ndarray:
        """Return a mask of the words that start a full window of `size` words within one text."""
        return np.arange(size, len(self) + size) <= self.bounds[1:][self.texts]

    def cut(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[bytes]:
        """Return the bytes spanning each inclusive range of word indices."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[first_idx].tolist(), self.ends[last_idx].tolist()
            )
        ]

    def spelled(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        buffers = (
            offsets(self.ends - self.starts),
            np.frombuffer(self.data, np.uint8)[self.in_word],
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, or of its first `prefix_bytes` bytes."""
        sizes = self.ends - self.starts
        sizes = sizes if prefix_bytes is None else np.minimum(sizes, prefix_bytes)
        u64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = mix64(
            (u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending_indices = np.flatnonzero(sizes > 8)
        for offset in range(8, _VECTOR_HASH_BYTES, 8):
            remaining_bytes = sizes[pending_indices] - offset
            blocks = (
                u64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] + blocks)
            pending_indices = pending_indices[remaining_bytes > 8]
        for idx in pending_indices:
            hashes[idx] = xxhash.xxh64_intdigest(
                self.data[self.starts[idx] : self.starts[idx] + sizes[idx]]
            )
        return hashes

    def characters(
        self, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word range, in code points from the start of its text."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        byte_offsets = np.stack(
            [
                self.text_starts[self.text_of(first_idx)],
                self.starts[first_idx],
                self.ends[last_idx],
            ]
        )
        base, start, end = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return start - base, end - base

    def spans(self, mask: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the text index and `SPAN_FIELDS` of each maximal run of words selected by `mask`."""
        first_idx, last_idx = runs(mask, self.bounds)
        text_ids = self.text_of(first_idx)
        (start, end), base = self.characters(first_idx, last_idx), self.bounds[text_ids]
        return text_ids, {
            "first_word": first_idx - base,
            "last_word": last_idx - base,
            "start": start,
            "end": end,
        }


# Word indices are zero-based within each text. `start` and `end` are code point offsets, and `end` is exclusive.
SPAN_FIELDS = "first_word: bigint, last_word: bigint, start: bigint, end: bigint"
