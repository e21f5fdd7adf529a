"""Queries that run the corpus operators on a data directory with production settings."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from longstop.llm import classifier, quality_rules, token_files
from longstop.llm.batches import (
    DerivedColumn,
    with_derived_columns,
    make_text_derived_column,
)
from longstop.llm.bpe import BytePairCodec
from longstop.llm.corpus import load_documents, load_labels, resolve_tokenizer_path
from longstop.llm.exact_dedup import mark_exact_duplicates
from longstop.llm.expressions import text_or_empty
from longstop.llm.license_templates import MENTION
from longstop.llm.licenses import scan_licenses
from longstop.llm.mixing import MixPlan, plan_mix, make_cyclic_weights
from longstop.llm.sharding import assign_shards, write_shards
from longstop.llm.simhash import find_near_duplicate_groups
from longstop.sources import storage

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of well-known licence names and all template-matched labels for each document."""
    mentions = F.filter("matches", lambda match: match["kind"] == MENTION)
    return scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        _format_labels(mentions["label"]).alias("base_labels"),
        _format_labels(F.col("matches.label")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics and filter results, using positively labelled documents as the trusted corpus."""
    docs = load_documents(spark, data_dir)
    trusted_df = quality_rules.select_trusted_documents(
        docs, load_labels(spark, data_dir)
    )
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_ratio_model(trusted_df, docs)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate connected component."""
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return find_near_duplicate_groups(load_documents(spark, data_dir)).select(
        "doc_id", hex_fingerprint, "component_id", "kept"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's position, length and checksum."""
    output_dir = storage.new_temp_path(spark, "tokens")
    docs = load_documents(spark, data_dir)
    layout = token_files.TokenFileLayout(EOS_TOKEN_ID)
    token_files.write_token_files(
        docs,
        output_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        layout,
        by_word=True,
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report the token count and digests of the token ids and decoded bytes."""
    return encode_and_verify(
        load_documents(spark, data_dir).select("doc_id", "text"), with_ids=False
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the production mix samples from each document, with its source's size and target."""
    usage_df = plan_production_mix(load_documents(spark, data_dir)).usage()
    return usage_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication retains it."""
    return mark_exact_duplicates(load_documents(spark, data_dir))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards, Hilbert-clustered by source, language and length, and report their contents."""
    sharded_df = assign_shards(
        load_documents(spark, data_dir),
        ["source", "lang", "n_chars"],
        NUM_SHARDS,
        size="n_chars",
    )
    text_bytes = text_or_empty().cast("binary")
    return write_shards(sharded_df, storage.new_temp_path(spark, "shards")).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a classifier trained without the 25% holdout."""
    stats_df = classifier.compute_document_statistics(load_documents(spark, data_dir))
    scored_df = classifier.fit_quality_model(
        stats_df, load_training_labels(spark, data_dir)
    ).score(stats_df)
    predicted = (F.col("score") >= classifier.ACCEPT_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training labels, excluding a deterministic 25% holdout reserved for evaluation."""
    return load_labels(spark, data_dir).filter(~_is_held_out())


def plan_production_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus word count, with cyclic source weights 5, 2, 1 and at most two epochs per source."""
    return plan_mix(docs, make_cyclic_weights(5, 2, 1), budget=1.5, max_passes=2)


def encode_and_verify(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Replace each text with its byte-level BPE token ids, token count, and digests of the ids and decoded bytes."""
    codec = BytePairCodec(docs.sparkSession, resolve_tokenizer_path(BYTE_RANKS_FILE))
    return with_derived_columns(
        docs,
        codec.encoding,
        codec.decoding,
        DerivedColumn(
            "n_tokens",
            "long",
            "token_ids",
            lambda ids: ids.value_lengths().cast(pa.int64()),
        ),
        DerivedColumn("ids_sha256", "string", "token_ids", _hash_token_ids),
        make_text_derived_column(
            "decoded_sha256",
            "string",
            lambda content: hashlib.sha256(content).hexdigest(),
            source="decoded",
        ),
        drop=["text", "decoded"] if with_ids else ["text", "decoded", "token_ids"],
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _hash_token_ids(lists: pa.ListArray) -> pa.Array:
    return pa.array(
        hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest() for ids in lists
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
