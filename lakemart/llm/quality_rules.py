"""Quality filtering with count-based heuristics and per-language perplexity bounds.

Perplexity far above that of other documents in the same language indicates gibberish or symbol-heavy text. Perplexity
far below it indicates templated text or keyword stuffing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import combine_hashes, mix64, run_lengths, run_starts
from lakemart.llm.batches import map_chunks
from lakemart.llm.kneser_ney import BigramModel
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import (
    select_comparable_texts,
    or_empty,
    deduplicate_documents,
    with_struct_fields,
    join_results,
)
from lakemart.llm.words import Words, is_any_of

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

# Lower bound on log perplexity, as a fraction of the language's median. It is deliberately low: duplicates in the
# corpus reduce the perplexity of good text, and removing them is left to deduplication.
FLOOR_RATIO = 0.2

# Upper bound, in standard deviations above the median. The deviation is estimated from the upper half of the
# distribution, which duplicates do not affect, and has a floor so that languages with few documents get usable bounds.
DEVIATIONS_ABOVE = 3.0
_MIN_DEVIATION = 0.4
_UPPER_QUARTILE_Z_SCORE = 0.6745

# Word count at which the sampling variance of a document's log perplexity equals the variance between documents.
_NOISY_WORDS = 50

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_quality(
    docs: DataFrame,
    floor_share: float = FLOOR_RATIO,
    deviations: float = DEVIATIONS_ABOVE,
) -> DataFrame:
    """Add the ``apply_base_rules`` columns, ``perplexity``, its bounds for the document's ``lang``, and a ``kept`` flag.

    The model and bounds are fitted on all documents. A null language is treated as a separate language. Texts without
    words have no perplexity and fail the base rules. Rows with the same id are treated as one document, and rows with
    a null id are checked against the base rules only.
    """
    docs = deduplicate_documents(docs)
    languages = docs.select("doc_id", F.xxhash64("lang").alias("language"))
    scored = Checkpoint(
        BigramModel.count(select_comparable_texts(docs))
        .perplexities()
        .join(languages, "doc_id")
    ).rows
    language_stats = Checkpoint(
        _log_perplexity_stats(scored.filter(F.col("n_words") >= MIN_WORDS))
    )
    upper_margin = (
        deviations * F.col("deviation") * F.sqrt(1 + _NOISY_WORDS / F.col("n_words"))
    )
    with_bounds = language_stats.attach_to(scored, "language").select(
        "doc_id",
        "perplexity",
        F.exp(F.col("median") * floor_share).alias("min_perplexity"),
        F.exp(F.col("median") + upper_margin).alias("max_perplexity"),
    )
    in_bounds = F.col("perplexity").between(
        F.col("min_perplexity"), F.col("max_perplexity")
    )
    passes_filters = ~F.col("base_failed") & F.coalesce(in_bounds, F.lit(True))
    return join_results(apply_base_rules(docs), with_bounds).withColumn(
        "kept", passes_filters
    )


def apply_base_rules(docs: DataFrame) -> DataFrame:
    """Add count metrics for each row's ``text``, and a ``base_failed`` flag if it is too short or too repetitive.

    The metrics count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an earlier line, and
    words covered by a repeated n-gram of ``REPEAT_WINDOW`` words. All counts are 0 for a null text.
    """
    schema = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(
        docs, map_chunks(_compute_text_counts, or_empty("text"), schema)
    ).withColumn("base_failed", failed)


def _log_perplexity_stats(scored: DataFrame) -> DataFrame:
    """Compute each language's ``median`` and ``deviation``. Rounding keeps cardinality low for exact percentiles."""
    quartiles = F.percentile(F.round(F.log("perplexity"), 2), [0.5, 0.75]).alias(
        "quartiles"
    )
    median = F.col("quartiles")[0]
    upper_quartile = F.col("quartiles")[1]
    deviation = F.greatest(
        (upper_quartile - median) / _UPPER_QUARTILE_Z_SCORE, F.lit(_MIN_DEVIATION)
    )
    summary = scored.groupBy("language").agg(quartiles)
    return summary.select(
        "language", median.alias("median"), deviation.alias("deviation")
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    word_bytes = np.bincount(words.rows, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    word_chars = pc.utf8_length(texts).to_numpy() - (words.sizes - word_bytes)
    symbol_offsets = np.flatnonzero(is_any_of(words.data, SYMBOLS))
    n_symbols = np.diff(
        np.searchsorted(symbol_offsets, np.cumsum(words.sizes)), prepend=0
    )
    n_dup_lines = np.array(
        [
            _count_duplicate_lines(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            word_chars,
            n_symbols,
            n_dup_lines,
            _count_repeated_words(words),
        ],
        _COUNT_COLUMNS,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, hashes = words.windows(REPEAT_WINDOW)
    hashes = combine_hashes(hashes, mix64(words.rows[window_starts]))
    order = np.argsort(hashes)
    counts = run_lengths(run_starts(hashes[order]), len(order))
    repeat_starts = np.sort(window_starts[order[np.repeat(counts > 1, counts)]])
    newly_covered = np.diff(repeat_starts, prepend=-REPEAT_WINDOW).clip(
        max=REPEAT_WINDOW
    )
    return np.bincount(
        words.rows[repeat_starts], newly_covered, len(words.counts)
    ).astype(np.int64)
