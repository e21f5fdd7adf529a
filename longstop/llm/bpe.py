"""Byte-level BPE encoding and decoding using a merge ranks file.

Texts are split into pre-tokens with a regex. Within each pre-token, the adjacent pair whose concatenated bytes have
the lowest rank is merged, leftmost first, until no mergeable pair remains. Tokens are stored in linked lists, and
candidate pairs in a bucket queue (one bucket per rank) indexed by a hierarchical bitmap. Each bucket is merged in one
vectorised step across all uncached pre-tokens in a batch, so a million-byte pre-token costs no more per byte than a
short word.

Rows are processed independently, without a shuffle: null ids, duplicate rows and other columns pass through.
"""

from __future__ import annotations

import base64
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from longstop.llm.batches import (
    DerivedColumn,
    with_derived_columns,
    list_array,
    broadcast_with_worker_cache,
)
from longstop.llm.word_cache import WordCache, concat_lists, flatten_to_bytes

# The pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Merging uses about 20x the input size in memory, but the number of steps per batch barely depends on batch size.
_BATCH_BYTES = 6 << 20
_CACHE_BYTES = 24 << 20
_SENTINEL = -1


class BytePairCodec:
    """Encodes and decodes DataFrame columns using a vocabulary that is broadcast once."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        get_vocabulary = broadcast_with_worker_cache(
            spark, Vocabulary, read_ranks(ranks_path)
        )
        self.encoding = DerivedColumn(
            "token_ids",
            "array<int>",
            "text",
            lambda text: get_vocabulary().encode(text),
            _BATCH_BYTES,
        )
        self.decoding = DerivedColumn(
            "decoded", "binary", "token_ids", lambda ids: get_vocabulary().decode(ids)
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``token_ids``. There are no special tokens, and null or empty text yields no ids."""
        return with_derived_columns(docs, self.encoding, drop=["text"])

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Replace ``token_ids`` with ``decoded`` bytes. A null list, or a null or unknown id, decodes to null."""
        return with_derived_columns(encoded, self.decoding, drop=["token_ids"])


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local file with one base64 token and its rank per line. All 256 byte values must have a rank."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([code]) not in ranks for code in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no rank."
        )
    return ranks


class RankQueue:
    """A bucket priority queue of positions that pops the lowest rank first.

    Bit r of the bottom bitmap level is set if rank r has a bucket. A bit in a higher level is set if the corresponding
    64-bit word in the level below is nonzero. Finding the lowest rank takes one find-first-set per level.
    """

    def __init__(self, size: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels: list[list[int]] = []
        while not self._levels or size > 1:
            size = (size + 63) // 64
            self._levels.append([0] * size)

    def __bool__(self) -> bool:
        return bool(self._buckets)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping negative ranks."""
        entries = (ranks.astype(np.int64) << 32 | positions)[ranks >= 0]
        if not len(entries):
            return
        entries.sort()
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        rank_boundaries = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        for start, stop in pairwise([0, *rank_boundaries.tolist(), len(entries)]):
            self._bucket(ranks.item(start)).append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        rank = 0
        for level in reversed(self._levels):
            word = level[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        bit = rank
        for level in self._levels:
            level[bit >> 6] ^= 1 << (bit & 63)
            bit >>= 6
            if level[bit]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))

    def _bucket(self, rank: int) -> list[np.ndarray]:
        if rank not in self._buckets:
            self._buckets[rank] = []
            bit = rank
            for level in self._levels:
                level[bit >> 6] |= 1 << (bit & 63)
                bit >>= 6
        return self._buckets[rank]


class Vocabulary:
    """Encodes and decodes Arrow arrays within a task. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([code])] for code in range(256)], np.int32
        )
        rank_by_pair = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        # A trailing sentinel keeps binary search results in bounds.
        self._pairs, self._pair_ranks = np.array(
            [*sorted(rank_by_pair.items()), (1 << 62, _SENTINEL)]
        ).T.copy()
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Invalid UTF-8 is read as the replacement character."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)

    def merge(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids of each pre-token."""
        data, offsets = flatten_to_bytes(pre_tokens)
        token_list = _TokenLinkedList(
            np.insert(self._byte_ids[data], offsets, _SENTINEL), self
        )
        queue = RankQueue(len(self._tokens))
        queue.push(
            token_list.pair_rank, np.arange(len(token_list.pair_rank), dtype=np.int32)
        )
        while queue:
            rank, starts = queue.pop()
            # Skip stale queue entries left behind when a neighbouring pair was merged.
            starts = starts[token_list.pair_rank[starts] == rank]
            if len(starts):
                starts.sort()
                queue.push(*token_list.merge(rank, starts))
        token_positions = np.flatnonzero(token_list.token != _SENTINEL)
        separator_positions = offsets + np.arange(len(offsets))
        return list_array(
            token_list.token[token_positions],
            np.diff(np.searchsorted(token_positions, separator_positions)),
        )

    def rank_of_pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. The result is negative if the pair has no rank or either id is negative."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        indices[self._pairs[indices] != pairs] = -1
        return self._pair_ranks[indices]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        word_splits = [
            self._split(word.decode(errors="replace"))
            for word in words.to_numpy(zero_copy_only=False)
        ]
        offsets = np.cumsum([0, *map(len, word_splits)])
        pre_tokens = pa.array(
            list(chain.from_iterable(word_splits)), pa.string()
        ).dictionary_encode()
        del word_splits
        return concat_lists(
            self.merge(pre_tokens.dictionary).take(pre_tokens.indices), offsets
        )


class _TokenLinkedList:
    """A doubly linked list of tokens, with sentinels around each pre-token to prevent merges across boundaries.

    A token is indexed by the position of its first byte. ``pair_rank`` holds its merge rank with the next token.
    """

    def __init__(self, token_ids: np.ndarray, vocabulary: Vocabulary):
        self.token = token_ids
        self.pair_rank = vocabulary.rank_of_pair(token_ids[:-1], token_ids[1:]).astype(
            np.int32
        )
        self._following = np.arange(1, len(token_ids) + 1, dtype=np.int32)
        self._preceding = self._following - 2
        self._vocabulary = vocabulary

    def merge(self, rank: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs at ``starts`` as if sequentially, left to right. Return ranks and positions to enqueue."""
        selected = self._without_overlaps(starts)
        left_ranks, right_ranks = self._ranks_after_merging(rank, selected)
        # With a hand-edited vocabulary, a merge can create a lower-ranked pair that preempts the rest of this bucket.
        creates_lower_rank = (
            np.minimum(left_ranks.view(np.uint64), right_ranks.view(np.uint64)) < rank
        )
        deferred = starts[:0]
        if creates_lower_rank.any():
            count = creates_lower_rank.argmax() + 1
            selected = selected[:count]
            left_ranks = left_ranks[:count]
            right_ranks = right_ranks[:count]
            deferred = starts[starts > selected[-1]]

        removed = self._following[selected]
        successors = self._following[removed]
        self.token[selected] = rank
        self.token[removed] = self.pair_rank[removed] = _SENTINEL
        self._following[selected], self._preceding[successors] = successors, selected
        predecessors = self._preceding[selected]
        self.pair_rank[selected] = right_ranks
        self.pair_rank[predecessors] = left_ranks
        to_enqueue = np.concatenate(
            [
                predecessors[:1],
                predecessors[1:][predecessors[1:] != selected[:-1]],
                selected,
                deferred,
            ]
        )
        return self.pair_rank[to_enqueue], to_enqueue

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical tokens, only every other pair can be merged."""
        overlaps = self._following[starts[:-1]] == starts[1:]
        if not overlaps.any():
            return starts
        indices = np.arange(len(starts))
        run_starts = np.maximum.accumulate(
            np.where(np.insert(overlaps, 0, False), 0, indices)
        )
        return starts[(indices - run_starts) % 2 == 0]

    def _ranks_after_merging(self, rank: int, starts: np.ndarray) -> np.ndarray:
        """Return each new token's left and right pair ranks, assuming only the merges to its left have been applied."""
        successors = self._following[self._following[starts]]
        left_tokens = self.token[self._preceding[starts]]
        left_tokens[1:][successors[:-1] == starts[1:]] = rank
        triples = np.concatenate(
            [left_tokens, np.full(len(starts), rank), self.token[successors]]
        ).reshape(3, -1)
        return self._vocabulary.rank_of_pair(triples[:2], triples[1:])
