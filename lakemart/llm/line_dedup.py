"""Deduplicate lines across documents using only Spark SQL functions.

Only 128-bit line hashes are sorted. They are range-partitioned and ordered by document and position, so a single
streaming pass sees each line's first occurrence before its duplicates. The result is a compact bitmap per document
that can be stored and applied to the texts later.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import (
    array_sum,
    select_comparable_texts,
    or_empty,
    deduplicate_documents,
    join_results,
)
from lakemart.llm.words import WHITE_SPACE

MIN_CHARS = 10

# A line is a hot key if its count exceeds both MIN_LINES_PER_SALT and 1 / MAX_HOT_LINES of all lines.
MAX_HOT_LINES = 100_000
MIN_LINES_PER_SALT = 1_000

_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove lines seen in earlier documents from ``text``, and add ``n_lines``, ``n_dropped`` and ``keep_runs``.

    Lines are compared after trimming whitespace and lowercasing A-Z. Normalized lines shorter than ``min_chars`` code
    points are always kept, as are duplicates within the first document that contains a line. A null or empty text
    counts as one empty line. Rows with the same id count as one document, and a row with a null id keeps all lines.
    """
    docs = deduplicate_documents(docs)
    docs_with_bitmaps = join_results(docs, build_keep_bitmaps(docs, min_chars))
    lines = F.split(or_empty("text"), "\n")
    runs = F.coalesce("keep_runs", F.array(F.size(lines)))
    keep_mask = F.flatten(
        F.transform(runs, lambda length, index: F.array_repeat(index % 2 == 0, length))
    )
    return docs_with_bitmaps.withColumns(
        {
            "text": F.array_join(
                F.zip_with(lines, keep_mask, lambda line, keep: F.when(keep, line)),
                "\n",
            ),
            "n_lines": array_sum(runs),
            "n_dropped": array_sum(F.filter(runs, lambda _, index: index % 2 == 1)),
            "keep_runs": runs,
        }
    )


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Build each document's run-length encoded line bitmap, ``keep_runs``. ``docs`` must be unique by ``doc_id``.

    Runs alternate between kept and dropped lines, starting with kept lines: ``[0, 2, 5]`` drops two lines and
    keeps the next five.
    """
    normalized_lines = F.transform(F.split(or_empty("text"), "\n"), _normalize_line)
    hashes = F.transform(
        normalized_lines,
        lambda line: F.when(F.length(line) >= min_chars, _hash_line(line)),
    )
    hashed = Checkpoint(
        select_comparable_texts(docs).select("doc_id", hashes.alias("lines")),
        weight=F.size("lines"),
    )
    lines = (
        hashed.rows.select("doc_id", F.posexplode("lines").alias("position", "line"))
        .filter(F.col("line").isNotNull())
        .select("line.*", "doc_id", "position")
    )
    duplicates = (
        _find_duplicate_lines(lines, hashed.size)
        .groupBy("doc_id")
        .agg(F.collect_list("position").alias("dropped"))
    )
    runs = _run_length_encode(
        F.coalesce("dropped", F.array().cast("array<int>")), F.col("n_lines")
    )
    line_counts = hashed.rows.select("doc_id", F.size("lines").alias("n_lines"))
    return line_counts.join(duplicates, "doc_id", "left").select(
        "doc_id", runs.alias("keep_runs")
    )


def _find_duplicate_lines(lines: DataFrame, line_count: int) -> DataFrame:
    """Return the occurrences of each line outside the first document that contains it.

    Hot lines are salted to avoid skew, so they may span range partitions. Their first document is looked up in a
    broadcast table, which has fewer than ``MAX_HOT_LINES`` rows.
    """
    lines_per_salt = max(MIN_LINES_PER_SALT, line_count // MAX_HOT_LINES + 1)
    hot_lines = Checkpoint(
        lines.groupBy(*_HASH_COLUMNS)
        .agg(
            F.min("doc_id").alias("holder"),
            F.ceil(F.count("*") / lines_per_salt).alias("lanes"),
        )
        .filter("lanes > 1")
    )
    salt = F.pmod(F.xxhash64("doc_id", "position"), F.coalesce("lanes", F.lit(1)))
    window = (
        Window.partitionBy(*_HASH_COLUMNS, "lane")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lines.join(F.broadcast(hot_lines.rows), _HASH_COLUMNS, "left")
        .select(*_HASH_COLUMNS, salt.alias("lane"), "doc_id", "position", "holder")
        .repartitionByRange(*_HASH_COLUMNS, "lane")
        .sortWithinPartitions(*_HASH_COLUMNS, "lane", "doc_id", "position")
        .withColumn("holder", F.coalesce("holder", F.first("doc_id").over(window)))
        .filter("doc_id != holder")
    )


def _normalize_line(line: Column) -> Column:
    return F.translate(
        F.btrim(line, F.lit(WHITE_SPACE)),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def _hash_line(line: Column) -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(name), line).alias(name) for name in _HASH_COLUMNS)
    )


def _run_length_encode(dropped_positions: Column, n_lines: Column) -> Column:
    """Encode dropped line positions as alternating run lengths of kept and dropped lines."""
    next_positions = F.transform(dropped_positions, lambda position: position + 1)
    starts = F.array_except(dropped_positions, next_positions)
    stops = F.array_except(next_positions, dropped_positions)
    run_ends = F.array_sort(F.array_union(F.concat(starts, stops), F.array(n_lines)))
    return F.array_compact(
        F.zip_with(
            run_ends, F.array_prepend(run_ends, 0), lambda end, start: end - start
        )
    )
