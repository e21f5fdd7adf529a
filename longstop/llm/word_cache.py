"""Vectorized tokenization that encodes each distinct word once and avoids a per-word Python loop."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Caches token ids by word, up to ``capacity`` bytes. Cache misses are encoded with ``encode_words``.

    Text is split before each space or newline that follows a visible character, so words include their leading
    whitespace. It is also split between a lowercase ASCII letter and any character in ``punctuation``. This works
    for any tokenizer whose tokens never span these boundaries.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int,
        punctuation: bytes = b"",
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._marks = punctuation
        self._words = pa.array([], pa.binary())
        self._ids = encode_words(self._words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text, or an empty list for a null text."""
        # Arrow's memory pool would otherwise retain the previous batch's allocations.
        pa.default_memory_pool().release_unused()
        words, text_offsets = _split_into_words(texts, self._marks)
        dict_encoded = words.dictionary_encode()
        return concat_lists(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices),
            text_offsets,
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            # Frequent words tend to appear early, so evict the newer half of the cache.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each consecutive pair of ascending ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _split_into_words(
    texts: pa.Array, punctuation: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset into it."""
    data, text_offsets = flatten_to_bytes(texts)
    # Only split after characters known to be visible: printable non-space ASCII and two-byte characters from U+00C0.
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    is_boundary[2:] |= data[:-1] >= 0xC3
    is_boundary[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    for mark in punctuation:
        is_boundary[1:-1] |= (
            (data[:-1] >= ord("a")) & (data[:-1] <= ord("z")) & (data[1:] == mark)
        )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, text_offsets)
