"""Prepare training tokens from raw documents: quality filtering, exact and near deduplication, mixing and tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but the last preserve
the input columns. Null texts are treated as empty and filtered out by the first stage, null and duplicate ids are
passed through, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from longstop.llm.classifier import drop_low_quality
from longstop.llm.corpus import load_documents
from longstop.llm.exact_dedup import drop_exact_duplicates
from longstop.llm.queries import (
    encode_and_verify,
    plan_production_mix,
    load_training_labels,
)
from longstop.llm.simhash import drop_near_duplicates
from longstop.session import get_session
from longstop.sources.storage import Checkpoints, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and return the documents it accepts."""
    return drop_low_quality(docs, load_training_labels(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by case-insensitive text, keeping the highest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in mix order, with each one sampled zero, one or two times."""
    return plan_production_mix(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with byte-level token ids and add digests to verify them."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to Parquet for the next stage."""
    docs = load_documents(spark, sf_dir)
    checkpoints = Checkpoints(spark, "corpus")
    for _, stage in STAGES:
        docs = checkpoints.save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the encoded corpus")
    args = parser.parse_args()
    spark = get_session()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
