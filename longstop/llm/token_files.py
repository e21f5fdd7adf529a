"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map and index.

Documents are terminated with an end token, concatenated (by default in ``doc_id`` order) and split into sequences.
Each row of a file is one sequence:

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary fits and 32-bit otherwise;
- ``attention_mask``: a fixed-size list of booleans, false only for the padding in a file's last sequence;
- ``doc_ids`` and ``doc_ends``: the documents that end in the sequence, and their exclusive end offsets within it.

No document spans two files. A Parquet manifest, written last, lists the files in order. Each file is renamed to its
final path only once complete, so task retries are idempotent.

Null ids sort first, rows with equal ids are ordered deterministically, and duplicate rows are all written. A null
or empty text is encoded as just the end token.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from longstop.llm.batches import (
    list_array,
    broadcast_with_worker_cache,
    split_batch,
    text_bytes,
)
from longstop.llm.offsets import with_offsets
from longstop.llm.word_cache import WordCache
from longstop.sources import storage, tables
from longstop.sources.task_files import resolve_arrow_path

EncodedDocument = tuple[int | None, np.ndarray]

_MANIFEST = "manifest"
_BATCH_BYTES = 16 << 20
_CACHE_BYTES = 48 << 20
# Tokenizer output uses about 100 times the memory of the input text.
_TOKENIZER_BYTES = 1 << 15
_WORDS_PER_CHUNK = 128


@dataclass(frozen=True)
class TokenFileLayout:
    """Sequence packing settings. A file is closed after the document that brings it to ``ids_per_file`` tokens."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256
    ids_per_file: int = 1 << 24


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    layout: TokenFileLayout,
    by_word: bool = False,
    order_by: str = "doc_id",
) -> DataFrame:
    """Tokenize all texts into a new directory, which must be accessible to every executor, and return the manifest.

    ``tokenizer_path`` is a local ``tokenizers`` JSON file. Set ``by_word`` for a tokenizer that splits before
    whitespace and punctuation: each distinct word is then encoded once and cached, which is several times faster.
    ``order_by`` is the column to sort documents by, such as the ``place`` column assigned by dataset mixing.
    """
    spark = docs.sparkSession
    if storage.exists(spark, output_dir):
        raise FileExistsError(f"{output_dir} exists already. Choose a new folder.")
    base_uri = storage.qualify_path(spark, output_dir)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = broadcast_with_worker_cache(
        spark, lambda json: _Encoder(json, layout, by_word), tokenizer_json
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch(batch, "text", _BATCH_BYTES)
        )
        encoded = (
            row
            for chunk in chunks
            for row in zip(
                chunk["doc_id"].to_pylist(), get_encoder().encode(chunk["text"])
            )
        )
        for file_index, documents in enumerate(
            _group_into_files(encoded, layout.ids_per_file)
        ):
            filename = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:05d}.arrows"
            )
            sequences = _pack_sequences(documents, layout)
            _write_stream(
                f"{base_uri}/{filename}", sequences, layout.sequences_per_batch
            )
            counts = (
                len(documents),
                sum(len(ids) for _, ids in documents),
                sequences.num_rows,
            )
            yield pa.record_batch(
                [[value] for value in (filename, *counts)],
                ["file", "documents", "tokens", "sequences"],
            )

    # Include the text hash in the range partitioning key so that a heavily skewed id is split across partitions.
    sort_keys = order_by, F.xxhash64("text")
    sorted_docs = (
        docs.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.col("doc_id").cast("long"), "text")
    )
    file_stats = sorted_docs.mapInArrow(
        write_partition, "file string, documents long, tokens long, sequences long"
    )
    manifest = with_offsets(
        storage.materialize(file_stats, "token-files"), ["file"], F.col("tokens")
    )
    return tables.save(
        manifest.withColumnRenamed("offset", "first_token"), output_dir, _MANIFEST
    )


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``token_ids``.

    ``start`` is the global token offset, excluding padding. The checksum is computed over the token ids as
    little-endian 32-bit integers, regardless of their stored width.
    """
    manifest = tables.read_table(spark, tables.table_path(input_dir, _MANIFEST))
    base_uri = storage.qualify_path(spark, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            doc_ids, end_offsets, ids = TokenFile(
                f"{base_uri}/{entry['file']}"
            ).documents()
            lengths = np.diff(end_offsets, prepend=0)
            columns = {
                "doc_id": doc_ids,
                "start": entry["first_token"] + end_offsets - lengths,
                "n_tokens": lengths,
                "ids_crc32": [
                    zlib.crc32(doc_tokens.astype("<u4"))
                    for doc_tokens in np.split(ids, end_offsets[:-1])
                ],
            }
            if with_ids:
                columns["token_ids"] = list_array(ids.astype(np.int32), lengths)
            yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", token_ids array<int>" if with_ids else ""
    )
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access reader for the sequences in one file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str):
        file_system, path = resolve_arrow_path(location)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_stream(path)
        ) as source:
            self._batches = list(pa.ipc.open_stream(source))

    def __len__(self) -> int:
        return sum(batch.num_rows for batch in self._batches)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return views of a sequence's token ids and attention mask."""
        batch_index, row_index = divmod(
            range(len(self))[index] if index < 0 else index, self._batches[0].num_rows
        )
        batch = self._batches[batch_index]
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the document ids, their end offsets, and all token ids excluding padding."""
        table = pa.Table.from_batches(self._batches)
        ids, mask, doc_ids, doc_ends = (
            column.combine_chunks() for column in table.columns
        )
        sequence_starts = (
            doc_ends.value_parent_indices().to_numpy().astype(np.int64)
            * ids.type.list_size
        )
        tokens = ids.flatten().to_numpy()[: mask.flatten().true_count]
        return (
            doc_ids.flatten(),
            sequence_starts + doc_ends.flatten().to_numpy(),
            tokens,
        )


class _Encoder:
    """Encodes texts as token ids and appends the end token to each."""

    def __init__(self, tokenizer_json: str, layout: TokenFileLayout, by_word: bool):
        # Each Spark task gets one core, so the tokenizer shouldn't start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(
            *self._tokenizer.get_vocab().values(), layout.end_id, layout.pad_id
        )
        self._width = np.dtype(np.uint16 if max_token_id < 1 << 16 else np.uint32)
        self._end = np.array([layout.end_id], self._width)
        self._encode = (
            WordCache(self._encode_words, _CACHE_BYTES, b".,").encode
            if by_word
            else self._encode_each
        )
        sample_texts = pa.array([" One word,\tthen.\n\nanother  one "])
        if self._encode(sample_texts) != self._encode_each(sample_texts):
            raise ValueError(
                "This tokenizer has tokens that reach across words, so it can't encode word by word."
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.concatenate([ids.values.to_numpy(), self._end])
            for ids in self._encode(texts)
        ]

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.from_numpy_dtype(self._width))
        encoded = [pa.array([], list_type)]
        for chunk in split_batch(
            pa.record_batch({"text": texts}), "text", _TOKENIZER_BYTES
        ):
            strings = [
                text.decode(errors="replace") for text in text_bytes(chunk["text"])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], list_type)
            )
        return pa.concat_arrays(encoded)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks and split the tokens by offset, since per-string overhead costs as much as a word."""
        ids = [np.empty(0, self._width)]
        lengths = [np.empty(0, np.int64)]
        for chunk in _chunk_words(
            word.decode(errors="replace") for word in text_bytes(words)
        ):
            encoding = self._tokenizer.encode("".join(chunk), add_special_tokens=False)
            word_boundaries = np.fromiter(map(len, chunk[:-1]), np.int64).cumsum()
            word_indices = word_boundaries.searchsorted(
                [start for start, _ in encoding.offsets], "right"
            )
            ids.append(np.array(encoding.ids, self._width))
            lengths.append(np.bincount(word_indices, minlength=len(chunk)))
        return list_array(np.concatenate(ids), np.concatenate(lengths))


def _chunk_words(words: Iterable[str]) -> Iterator[list[str]]:
    """Yield chunks of words that tokenize the same when joined: at each boundary, whitespace follows an alphanumeric."""
    chunk: list[str] = []
    for word in words:
        if chunk and (
            len(chunk) == _WORDS_PER_CHUNK
            or word[0] not in " \n"
            or not chunk[-1][-1].isalnum()
        ):
            yield chunk
            chunk = []
        chunk.append(word)
    if chunk:
        yield chunk


def _group_into_files(
    documents: Iterable[EncodedDocument], ids_per_file: int
) -> Iterator[list[EncodedDocument]]:
    buffer, num_tokens = [], 0
    for document in documents:
        buffer.append(document)
        num_tokens += len(document[1])
        if num_tokens >= ids_per_file:
            yield buffer
            buffer, num_tokens = [], 0
    if buffer:
        yield buffer


def _pack_sequences(
    documents: list[EncodedDocument], layout: TokenFileLayout
) -> pa.Table:
    doc_ids, encoded = zip(*documents)
    sequence_length = layout.sequence_length
    end_offsets = np.cumsum([len(ids) for ids in encoded])
    padding = np.full(
        -end_offsets[-1] % sequence_length, layout.pad_id, encoded[0].dtype
    )
    ids = np.concatenate([*encoded, padding])
    mask = np.ones(len(ids), bool)
    mask[end_offsets[-1] :] = False
    end_sequence_indices, end_positions = np.divmod(end_offsets - 1, sequence_length)
    doc_end_counts = np.bincount(end_sequence_indices)
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(ids), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), sequence_length
            ),
            "doc_ids": list_array(pa.array(doc_ids, pa.int64()), doc_end_counts),
            "doc_ends": list_array(
                (end_positions + 1).astype(np.int32), doc_end_counts
            ),
        }
    )


def _write_stream(location: str, sequences: pa.Table, rows_per_batch: int) -> None:
    file_system, path = resolve_arrow_path(location)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, sequences.schema
    ) as stream:
        stream.write_table(sequences, rows_per_batch)
    file_system.move(temp_path, path)
