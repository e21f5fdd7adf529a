"""Test token files against the tokenizers library and check sequence access for training."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from longstop.llm import queries
from longstop.llm.corpus import resolve_tokenizer_path
from longstop.llm.mixing import plan_mix
from longstop.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_token_files,
    write_token_files,
)
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    read_texts,
    make_invalid_documents,
)


def make_reference_encoder(tokenizer_file, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def test_round_trip_matches_reference_tokenizer(spark, corpus_dir):
    encode = make_reference_encoder(queries.WORD_TOKENIZER_FILE, queries.EOS_TOKEN_ID)
    expected = []
    start = 0
    for doc_id, text in sorted(read_texts(corpus_dir).items()):
        ids = np.array(encode(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_round_trip(spark, corpus_dir), expected)


@pytest.mark.parametrize("end_id, width", [(50256, np.uint16), (70_000, np.uint32)])
def test_sequence_access_is_zero_copy_across_multiple_files(
    spark, tmp_path, as_if_huge, end_id, width
):
    rows = make_invalid_documents() + [
        make_document(10 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ]
    layout = TokenFileLayout(
        end_id, pad_id=7, sequence_length=16, sequences_per_batch=3, ids_per_file=150
    )
    output_dir = str(tmp_path / "token files")
    tokenizer_file = "byte_bpe_50k.json"
    manifest_df = write_token_files(
        make_documents_df(spark, rows, clashing=True),
        output_dir,
        resolve_tokenizer_path(tokenizer_file),
        layout,
    )

    stored_rows = read_token_files(spark, output_dir).orderBy("start").collect()
    encode = make_reference_encoder(tokenizer_file, end_id)
    assert [row.doc_id for row in stored_rows] == [None] * 3 + sorted(
        filter(None, (row["doc_id"] for row in rows))
    )
    assert_same_rows(
        [(r.doc_id, r.token_ids) for r in stored_rows],
        [(r["doc_id"], encode(r["text"])) for r in rows],
    )

    entries = manifest_df.orderBy("file").collect()
    unpadded_ids = []
    assert len(entries) > 4 and {entry.file for entry in entries} == {
        p.name for p in Path(output_dir).glob("*.arrows")
    }
    for entry in entries:
        allocated_before = pa.total_allocated_bytes()
        sequences = TokenFile(f"{output_dir}/{entry.file}")
        assert pa.total_allocated_bytes() <= allocated_before
        assert (len(sequences), len(unpadded_ids)) == (
            entry.sequences,
            entry.first_token,
        )
        assert sequences[-1][1].false_count == -entry.tokens % 16
        for ids, mask in sequences:
            assert (len(ids), ids.dtype, ids.flags.owndata) == (16, width, False)
            assert set(ids[mask.true_count :]) <= {7}
            unpadded_ids += ids[: mask.true_count].tolist()
    assert unpadded_ids == [token for row in stored_rows for token in row.token_ids]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, tmp_path, name):
    rng = random.Random(0)
    fragments = [*"abJé日İ😀7.,,'   \n\t\u00a0\u030c\x00", "the", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(1000)]
    docs = make_documents_df(spark, [make_document(*row) for row in enumerate(texts)])
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path(name), TokenFileLayout(2), by_word=True
    )
    stored_token_ids = [
        row.token_ids
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ]
    assert stored_token_ids == list(map(make_reference_encoder(name, 2), texts))


def test_token_files_preserve_mix_order(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [
            make_document(doc_id, "four words in all", "ab"[doc_id // 20])
            for doc_id in range(40)
        ],
    )
    mix = plan_mix(docs, {"a": 3, "b": 1}, max_passes=2, block_words=8)
    output_dir = str(tmp_path / "mixed")
    write_token_files(
        mix.texts(docs),
        output_dir,
        resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        TokenFileLayout(2),
        order_by="place",
    )
    stored_doc_ids = [
        row.doc_id
        for row in read_token_files(spark, output_dir).orderBy("start").collect()
    ]
    assert (
        stored_doc_ids
        == [row.doc_id for row in mix.documents(docs).collect()]
        != sorted(stored_doc_ids)
    )


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []),
            str(tmp_path),
            resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
            TokenFileLayout(2),
        )
