"""Tests for line deduplication against brute-force and SQL reference implementations."""

import random
import re

from lakemart.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from lakemart.llm.queries import line_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    run_reference_sql,
    with_extra_columns,
    make_documents_df_with_ids,
)
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_rows


def brute_force_line_dedup(texts):
    first_doc_ids, results = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [line.encode().strip().lower().decode() for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_matches_brute_force_with_skewed_key(spark):
    rng = random.Random(1)
    base_lines = [generate_text(rng, rng.randint(0, 5)) for _ in range(300)] + [
        "Écoute bien ça",
        "écoute bien ça",
        "ééééééééé",
    ]
    transforms = [str, str.upper, " \t{}\r".format, " {}".format]
    lines = [rng.choice(transforms)(rng.choice(base_lines)) for _ in range(4000)] + [
        "all rights reserved"
    ] * 4000
    texts = (
        ["\n".join(rng.sample(lines, rng.randint(1, 9))) for _ in range(1500)]
        + ["\n".join(lines)]
        + 2 * EDGE_CASE_TEXTS
    )
    result = drop_repeated_lines(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_dropped"
    ) == brute_force_line_dedup(texts)


def test_bitmaps_are_run_length_encoded_and_use_native_range_partitioning(spark):
    line = "a line of some length"
    texts = [
        f"{line}\n{line}",
        f"{line}\n{line}\na\nb\nc",
        f"a\n{line}\nb\n{line}",
        None,
    ]
    bitmaps = build_keep_bitmaps(make_documents_df(spark, texts))
    assert collect_sorted_rows(bitmaps) == [
        (0, [2]),
        (1, [0, 2, 3]),
        (2, [1, 1, 1, 1]),
        (3, [1]),
    ]
    plan = get_executed_plan(bitmaps)
    assert "rangepartitioning(high" in plan and not re.search(
        r"hashpartitioning\(high|Python|Arrow", plan
    )


def test_handles_duplicate_and_null_ids_and_column_name_collisions(spark):
    line = "a line of some length"
    docs = make_documents_df_with_ids(
        spark,
        [
            (1, line),
            (1, line),
            (2, None),
            (2, f"{line}\nmore"),
            (None, line),
            (None, line),
        ],
    )
    result = drop_repeated_lines(
        with_extra_columns(docs, "keep_runs", "n_lines", "lines", "count")
    )
    assert collect_sorted_rows(result, "doc_id", "text", "n_lines", "lines") == [
        (None, line, 1, "extra"),
        (None, line, 1, "extra"),
        (1, line, 1, "extra"),
        (2, "more", 2, "extra"),
    ]


def test_handles_empty_input(spark):
    assert collect_by_id(drop_repeated_lines(make_documents_df(spark, []))) == {}


def test_query_matches_reference_sql(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    assert_same_rows(
        line_dedup(spark, str(source_dir)), run_reference_sql("line_dedup", source_dir)
    )
