"""Queries that run each operator on its full table, hashing large outputs so that runs can be compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.bpe import decode_tokens, encode_texts, read_ranks
from lakemart.llm.chat import (
    format_conversations,
    parse_turns,
    turn_part_index,
    extract_loss_texts,
)
from lakemart.llm.decontamination import find_contamination
from lakemart.llm.html_extraction import MainTextExtractor
from lakemart.llm.line_dedup import drop_repeated_lines
from lakemart.llm.near_dedup import find_near_duplicates
from lakemart.llm.quality_classifier import QUALITY_THRESHOLD, QualityClassifier
from lakemart.llm.quality_rules import judge_quality
from lakemart.llm.stages import Checkpoint
from lakemart.llm.substring_dedup import remove_repeated_passages
from lakemart.llm.tables import array_sum, read_table
from lakemart.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from lakemart.llm.training import LabelledSample, held_out, training_labels
from lakemart.llm.words import WHITE_SPACE


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the formatted text back, and return counts and digests per conversation.

    Parts are parsed independently. Multi-part conversations are reassembled only for the digests, which cannot be
    computed per part.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part_summary = F.struct(
        F.col("part").isNull().alias("is_last"),
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(extract_loss_texts(formatted, F.col("loss_spans")), "").alias(
            "learned"
        ),
        F.length(formatted).alias("chars"),
    )
    parts = format_conversations(turns).withColumn("turns", parse_turns(formatted))
    multi_part_ids = Checkpoint(
        turns.select("conv_id", turn_part_index())
        .distinct()
        .groupBy("conv_id")
        .count()
        .filter("count > 1")
    ).rows
    single_part = parts.join(multi_part_ids, "conv_id", "anti").select(
        "conv_id", F.array(part_summary).alias("parts")
    )
    multi_part = (
        parts.join(multi_part_ids, "conv_id", "semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(part_summary)))
    )
    loss_text = F.array_join("parts.learned", "")
    return single_part.union(multi_part).select(
        "conv_id",
        array_sum(F.col("parts.n_turns")).alias("n_turns"),
        _sha256(F.array_join("parts.lines", "")).alias("turns_sha256"),
        F.length(loss_text).cast("bigint").alias("loss_chars"),
        _sha256(loss_text).alias("loss_sha256"),
        array_sum(F.col("parts.chars")).alias("formatted_chars"),
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode every document with BPE and decode it again."""
    ranks = read_ranks(ranks_path)
    encoded = encode_texts(_read_texts(spark, source_dir), ranks).drop("text")
    return decode_tokens(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256("decoded").alias("decoded_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which benchmark items each document leaks."""
    contamination = find_contamination(
        _read_texts(spark, source_dir), read_table(spark, source_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("bigint").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.distance").alias("least_distance"),
    )


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines that already appear in an earlier document."""
    deduplicated = drop_repeated_lines(_read_texts(spark, source_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 13-word sequences that already appear in an earlier document."""
    text = F.col("text")
    for whitespace_char in WHITE_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(whitespace_char), F.lit(" "))
    normalized_text = F.trim(F.regexp_replace(text, "  +", " "))
    return remove_repeated_passages(_read_texts(spark, source_dir), window=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        _sha256(normalized_text).alias("kept_sha256"),
        "shared_length",
    )


def html_extraction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, source_dir, "pages")
    return (
        MainTextExtractor.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def perplexity_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every document against the base rules and the perplexity bounds for its language."""
    return judge_quality(
        read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "perplexity",
        "min_perplexity",
        "max_perplexity",
    )


def near_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have Jaccard similarity >= 0.85, and keep the lowest id per group."""
    grouped = find_near_duplicates(
        _read_texts(spark, source_dir), shingle_words=3, similarity=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the toxicity classifier on the training split and score every document."""
    docs = _read_texts(spark, source_dir)
    sample = LabelledSample.draw(
        docs, training_labels(read_table(spark, source_dir, "labels"), "toxic")
    )
    return _predictions(ToxicityClassifier.fit(sample).score(docs), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the quality classifier on the training split and score every document."""
    docs = _read_texts(spark, source_dir)
    sample = LabelledSample.draw(
        docs, training_labels(read_table(spark, source_dir, "labels"), "quality")
    )
    return _predictions(QualityClassifier.fit(sample).score(docs), QUALITY_THRESHOLD)


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def _sha256(value: Column | str) -> Column:
    return F.sha2(value, 256)
