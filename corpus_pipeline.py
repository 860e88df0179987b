"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

Run it with ``spark-submit corpus_pipeline.py <tables> --output <folder>``. Every stage takes the SparkSession, the
previous stage's output and the root directory of the input tables. All stages but the last are filters that leave
retained rows unchanged, including any extra columns. Empty input produces empty output, and texts are never truncated.
Exact deduplication keeps one row from each set of duplicate rows; every other stage treats duplicates identically.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from shiftguard.llm.byte_pairs import BytePairCodec
from shiftguard.llm.decontamination import drop_contaminated
from shiftguard.llm.exact_copies import drop_exact_duplicates
from shiftguard.llm.near_copies import drop_near_duplicates
from shiftguard.llm.quality import drop_low_quality, fit_quality_model
from shiftguard.llm.queries import ENCODING_VOCABULARY, read_corpus_table
from shiftguard.llm.vocabularies import vocabulary_path
from shiftguard.runtime import build_session, ensure_min_partitions
from shiftguard.sources.location import Location


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on ``labels``; keep all rows if either class is missing.

    Null text is scored as empty. Empty text has no low-quality signal, so it may reach the output with zero tokens.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def filter_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def filter_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are retained."""
    return drop_near_duplicates(docs)


def filter_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Null and empty texts are retained."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``decodes_back``, which flags a lossless round trip.

    Null text produces no tokens. Existing columns with these names are overwritten.
    """
    codec = BytePairCodec.load(spark, vocabulary_path(ENCODING_VOCABULARY))
    encoded_df = docs.withColumn("token_ids", codec.round_trip("text"))
    tokens = col("token_ids")
    is_lossless = tokens.decoded == coalesce("text", lit("")).cast("binary")
    token_cols = {
        "token_ids": tokens.ids,
        "n_tokens": size(tokens.ids).cast("long"),
        "decodes_back": is_lossless,
    }
    return encoded_df.withColumns(token_cols).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", filter_exact_copies),
    ("ngram_jaccard_join", filter_near_copies),
    ("benchmark_decontamination", filter_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet under ``output`` or in shared scratch space."""
    output_dir = (
        Location(spark, output) if output else Location.scratch(spark, "corpus")
    )
    docs = ensure_min_partitions(read_corpus_table(spark, sf_dir))
    for name, stage in STAGES:
        docs = (output_dir / name).write_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    options = parser.parse_args()
    print(
        f"{run(build_session(), options.tables, output=options.output).count()} documents were encoded"
    )
