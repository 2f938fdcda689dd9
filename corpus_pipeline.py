"""Pre-training corpus pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py SOURCE_DIR OUTPUT_DIR

The source directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the previous
stage's output, and all but the last preserve the input columns. Every stage is checkpointed to the shared directory,
so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.bpe import decode_tokens, encode_texts, read_ranks
from lakemart.llm.decontamination import find_contamination
from lakemart.llm.line_dedup import drop_repeated_lines
from lakemart.llm.near_dedup import find_near_duplicates
from lakemart.llm.quality_classifier import QUALITY_THRESHOLD, QualityClassifier
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import or_empty, read_table
from lakemart.llm.training import LabelledSample, training_labels
from lakemart.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the compression-based classifier, including all rows with null or empty text."""
    labels = training_labels(read_table(spark, sf_dir, "labels"), "quality")
    classifier = QualityClassifier.fit(LabelledSample.draw(docs, labels))
    return _apply_filter_stage(
        docs, classifier.score, F.col("score") >= QUALITY_THRESHOLD
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in an earlier document, and drop documents left blank as a result.

    Rows are deduplicated by id, rows with a null id keep their lines, and null text becomes an empty string.
    """
    deduped = _apply_filter_stage(
        docs,
        drop_repeated_lines,
        (F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"),
    )
    return deduped.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% similarity on five-word shingles).

    Rows are deduplicated by id. Rows with a null id or no words are always kept.
    """
    return _apply_filter_stage(
        docs,
        partial(find_near_duplicates, shingle_words=5, similarity=0.8),
        F.col("kept"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _apply_filter_stage(
        docs, partial(find_contamination, items=benchmark), ~F.col("contaminated")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as ``token_ids`` (empty for null text). ``round_trip`` flags whether they decode to the input."""
    ranks = read_ranks()
    texts = docs.select(
        "doc_id", "text", F.sha2(or_empty("text"), 256).alias("text_sha256")
    )
    return decode_tokens(encode_texts(texts, ranks).drop("text"), ranks).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("round_trip"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the token ids of the remaining documents."""
    docs = read_table(spark, sf_dir, "documents")
    prev_checkpoint = None
    for _, stage in STAGES:
        checkpoint = Checkpoint(stage(spark, docs, sf_dir))
        if prev_checkpoint:
            prev_checkpoint.discard()
        docs = checkpoint.rows
        prev_checkpoint = checkpoint
    return docs


def _apply_filter_stage(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply ``operator``, filter its output by ``condition`` and return the input columns with only ``text`` updated.

    The other columns are packed into a struct so that the operator's output columns cannot overwrite them.
    """
    passthrough = F.struct("*").dropFields("text").alias("others")
    filtered = operator(docs.select("doc_id", "text", passthrough)).filter(condition)
    return filtered.select(
        *(
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "source_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_dir", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
