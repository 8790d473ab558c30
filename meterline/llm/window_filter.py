"""A Bloom filter over word windows (n-grams), used to cheaply rule out texts with no overlap."""

from collections.abc import Iterator

import numpy as np

from meterline.llm.words import TokenizedTexts, mix64, compute_window_hashes

MAX_BYTES = 64 * 2**20

# Each text looks up thousands of windows, so the per-window false positive rate must be very low.
_NUM_PROBES = 8


class WindowBloomFilter:
    """Bloom filter for windows of multiple widths, using `size` bytes capped at `MAX_BYTES`.

    There are no false negatives. The false positive rate grows as the filter fills up.
    """

    def __init__(self, size: int) -> None:
        self._cells = np.zeros(min(max(size, 1), MAX_BYTES), np.uint8)
        self._widths: set[int] = set()

    def add(self, words: TokenizedTexts, widths: np.ndarray) -> None:
        """Add all windows of each text, using the per-text window width in `widths`."""
        word_hashes = words.hashes()
        text_indices = words.text_numbers()
        for width in np.unique(widths[widths > 0]).tolist():
            self._widths.add(width)
            window_hashes, window_text_indices = _hash_text_windows(
                word_hashes, text_indices, width
            )
            for byte_indices, bit_masks in self._probes(
                window_hashes[widths[window_text_indices] == width]
            ):
                np.bitwise_or.at(self._cells, byte_indices, bit_masks)

    def may_share(self, words: TokenizedTexts) -> np.ndarray:
        """Return a boolean mask of the texts that may have a window in the filter."""
        word_hashes = words.hashes()
        text_indices = words.text_numbers()
        may_overlap = np.zeros(len(words.counts), bool)
        for width in self._widths:
            window_hashes, window_text_indices = _hash_text_windows(
                word_hashes, text_indices, width
            )
            for _ in range(_NUM_PROBES):
                byte_indices, bit_masks = self._place(window_hashes)
                hits = np.flatnonzero(self._cells[byte_indices] & bit_masks)
                window_hashes = mix64(window_hashes[hits])
                window_text_indices = window_text_indices[hits]
            may_overlap[window_text_indices] = True
        return may_overlap

    def _probes(
        self, window_hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _ in range(_NUM_PROBES):
            yield self._place(window_hashes)
            window_hashes = mix64(window_hashes)

    def _place(self, window_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        byte_indices = (window_hashes >> np.uint64(3)) % np.uint64(len(self._cells))
        return byte_indices.view(np.int64), np.uint8(1) << (
            window_hashes & np.uint64(7)
        ).astype(np.uint8)


def _hash_text_windows(
    word_hashes: np.ndarray, text_indices: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every window that does not cross a text boundary."""
    window_hashes = compute_window_hashes(word_hashes, width)
    window_starts = np.flatnonzero(
        text_indices[: len(window_hashes)] == text_indices[width - 1 :]
    )
    return window_hashes[window_starts], text_indices[window_starts]
