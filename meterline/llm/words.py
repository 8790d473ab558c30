"""Vectorized tokenization of text batches, using NumPy arrays over their UTF-8 bytes.

Operators compare words by 64-bit hashes, which avoids creating a Python object per word.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

Span = tuple[int, int]

# Word byte lookup tables: all but ASCII whitespace, or ASCII letters, digits and non-ASCII bytes.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_LENGTH = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element i is bytes i to i + 7 as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them sorted. Ends are exclusive."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Attributes:
        data: The texts joined and padded with spaces, with ASCII letters optionally lowercased.
        origins: The byte offset of each text in `data`.
        starts, ends: The start and end byte offsets of each word in `data`.
        offsets: Text i has the words from `offsets[i]` up to `offsets[i + 1]`.
        counts: The number of words in each text.
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_table: bytes, lower: bool
    ) -> None:
        data = b" ".join([b"", *texts, b" " * 8])
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = boundaries[0::2] + 1
        self.ends = boundaries[1::2] + 1
        self.origins = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def stems(self, prefix_length: int) -> np.ndarray:
        """Hash the first `prefix_length` bytes of each word. The length must be at most eight."""
        prefix_masks = _LOW_BYTE_MASKS[
            np.minimum(self.ends - self.starts, prefix_length)
        ]
        return mix64(sliding_uint64_view(self.data)[self.starts] & prefix_masks)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        blocks = sliding_uint64_view(self.data)
        hashes = self.stems(8) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending]) ^ block
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return mix64(hashes)

    def per_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        bounds = self.offsets.tolist()
        return [values[start:end] for start, end in zip(bounds, bounds[1:])]

    def without(self, text_index: int, text: bytes, spans: Iterable[Span]) -> bytes:
        """Remove sorted word spans, and the separators inside them, from the text at `text_index`."""
        first_word = self.offsets[text_index]
        text_start = self.origins[text_index]
        segments, cursor = [], 0
        for start, end in spans:
            segments.append(text[cursor : self.starts[first_word + start] - text_start])
            cursor = self.ends[first_word + end - 1] - text_start
        return b"".join([*segments, text[cursor:]])


def compute_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` values, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_width += step
    return mix64(hashes)
