"""Test byte-level BPE against tiktoken and a reference implementation that merges one pair at a time."""

import hashlib
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from longstop.llm import bpe, queries
from longstop.llm.corpus import resolve_tokenizer_path
from longstop.llm.word_cache import WordCache
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    make_documents_df,
    generate_prose,
    read_texts,
    make_invalid_documents,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(resolve_tokenizer_path(queries.BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return bpe.Vocabulary(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_decode_to_original_text(
    spark, corpus_dir, library
):
    expected = []
    for doc_id, text in read_texts(corpus_dir).items():
        ids = np.array(library.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_same_rows(queries.byte_pair_round_trip(spark, corpus_dir), expected)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\x85\u00a0\u2003'stlaé×1.語")
        | st.text(st.characters(max_codepoint=0x52F))
    )
)
def test_encode_matches_tiktoken_for_arbitrary_text(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_merge_maps_each_token_to_its_rank(vocabulary, ranks):
    assert vocabulary.merge(pa.array(ranks.keys())).to_pylist() == [
        [rank] for rank in ranks.values()
    ]


def test_encodes_million_byte_pre_token(vocabulary, library):
    text = "".join(random.Random(0).choices("aaaeinst", k=1_000_000))
    assert vocabulary.decode(vocabulary.encode(pa.array([text]))).to_pylist() == [
        text.encode()
    ]
    assert vocabulary.encode(pa.array([text[:20_000]])).to_pylist() == [
        library.encode_ordinary(text[:20_000])
    ]


@pytest.mark.parametrize("seed", range(5))
def test_merge_prefers_lowest_rank_then_leftmost_pair_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in (2, 3, 4)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    tokens = [
        *(bytes([code]) for code in range(256)),
        *rng.sample(multibyte_tokens, 22),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}

    def reference_merge(pre_token):
        parts = [bytes([code]) for code in pre_token]
        while pairs := [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(itertools.pairwise(parts))
            if a + b in ranks
        ]:
            rank, index = min(pairs)
            parts[index : index + 2] = [tokens[rank]]
        return [ranks[part] for part in parts]

    pre_tokens = [bytes(rng.choices(b"aab", k=rng.randrange(40))) for _ in range(100)]
    assert bpe.Vocabulary(ranks).merge(pa.array(pre_tokens)).to_pylist() == list(
        map(reference_merge, pre_tokens)
    )


def test_rank_queue_pops_in_ascending_order_across_all_levels():
    queue = bpe.RankQueue(300_000)
    ranks = [299_999, 0, 4096, 63, -1, 64, 4095, 262_144, 63]
    queue.push(np.array(ranks), np.arange(len(ranks)))
    popped = [queue.pop() for _ in range(7)]
    assert not queue and [rank for rank, _ in popped] == sorted(set(ranks) - {-1})
    assert popped[1][1].tolist() == [3, 8]


def test_word_cache_eviction_does_not_change_results():
    cache = WordCache(
        lambda words: pa.array(map(list, words.to_pylist()), pa.list_(pa.uint8())),
        capacity=500,
    )
    rng = random.Random(0)
    for texts in (
        [generate_prose(rng, 50), "", generate_prose(rng, 5)] for _ in range(10)
    ):
        assert cache.encode(pa.array([None, *texts])[1:]).to_pylist() == [
            list(text.encode()) for text in texts
        ]


def test_round_trip_preserves_invalid_rows_and_extra_columns(spark):
    rows = make_invalid_documents()
    codec = bpe.BytePairCodec(
        spark, resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    decoded = codec.decode(codec.encode(make_documents_df(spark, rows, clashing=True)))
    assert set(COLLIDING_COLUMNS) < set(decoded.columns)
    assert_same_rows(
        decoded.select("doc_id", "decoded"),
        [(r["doc_id"], (r["text"] or "").encode()) for r in rows],
    )


def test_invalid_token_ids_decode_to_null(vocabulary):
    token_ids = pa.array(
        [[64, 65], [], None, [64, -1], [10**6], [None]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]
