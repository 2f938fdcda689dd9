"""Test that substring deduplication by level-wise doubling matches a brute-force comparison of all windows."""

import random

import pytest

from lakemart.llm.queries import substring_dedup
from lakemart.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_reference_sql,
    with_extra_columns,
    make_documents_df_with_ids,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def brute_force_dedup(texts, window):
    first_doc_by_window, results = {}, []
    for doc_id, text in enumerate(texts):
        words, removed_positions = split_words(text), set()
        for i in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + window]), doc_id)
                < doc_id
            ):
                removed_positions.update(range(i, i + window))
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_positions],
                len(words),
                len(removed_positions),
            )
        )
    return results


def make_numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("window, first_length", [(13, 4), (6, 1), (2, 4)])
def test_dedup_matches_brute_force(spark, window, first_length):
    rng = random.Random(window)
    passages = [generate_text(rng, size) for size in (3, 7, 12, 12, 13, 13, 14, 30, 60)]
    parts = [
        (
            rng.choice(passages)
            if rng.random() < 0.4
            else generate_text(rng, rng.randint(0, 9))
        )
        for _ in range(1200)
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(parts[i : i + 4]) for i in range(0, 1200, 4)
    ] + 2 * EDGE_CASE_TEXTS
    result_df = remove_repeated_passages(
        make_documents_df(spark, texts), window, first_length, measure_longest=False
    )
    rows = collect_sorted_rows(result_df, "doc_id", "text", "n_words", "n_removed")
    assert [
        (doc_id, split_words(text), *counts) for doc_id, text, *counts in rows
    ] == brute_force_dedup(texts, window)


def test_preserves_whitespace_and_reports_removed_spans_and_shared_length(spark):
    self_repeating_text = (
        f"{make_numbered_words(200, 220)} {make_numbered_words(200, 220)}"
    )
    texts = [
        make_numbered_words(0, 100),
        f"é\n\n{make_numbered_words(0, 60)}  b\tc {make_numbered_words(80, 93)}",
        make_numbered_words(5, 17),
        self_repeating_text,
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, texts))
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "removed_spans", "shared_length"
    ) == [
        (0, texts[0], [], 52),
        (1, "é\n\nb\tc ", [(1, 61), (63, 76)], 52),
        (2, texts[2], [], 8),
        (3, self_repeating_text, [], 0),
    ]


def test_shared_length_is_independent_of_passage_alignment(spark):
    texts, expected_lengths = [], []
    for size, shared_length in [
        (25, 13),
        (26, 26),
        (37, 26),
        (51, 26),
        (52, 52),
        (55, 52),
        (104, 104),
    ]:
        for offset in range(13):
            passage = make_numbered_words(1000 * len(texts), 1000 * len(texts) + size)
            for prefix_length in (offset // 2, offset):
                texts.append(
                    " ".join(
                        [
                            *(f"lead{len(texts)}x{i}" for i in range(prefix_length)),
                            passage,
                        ]
                    )
                )
                expected_lengths.append(shared_length)
    result_df = remove_repeated_passages(make_documents_df(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "shared_length") == list(
        enumerate(expected_lengths)
    )


def test_handles_duplicate_null_and_extreme_ids_and_column_name_collisions(spark):
    text = make_numbered_words(0, 13)
    docs_df = make_documents_df_with_ids(
        spark,
        [
            (-(2**63), text),
            (-(2**63), text),
            (2**63 - 1, text),
            (2**63 - 1, None),
            (None, text),
        ],
    )
    result_df = remove_repeated_passages(
        with_extra_columns(docs_df, "removed_spans", "n_words", "names", "length")
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "n_removed", "names"
    ) == [
        (None, 13, 0, "extra"),
        (-(2**63), 13, 0, "extra"),
        (2**63 - 1, 13, 13, "extra"),
    ]


def test_handles_very_long_document(spark):
    texts = [make_numbered_words(700_000, 700_020), make_numbered_words(0, 700_030)]
    result_df = remove_repeated_passages(make_documents_df(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "removed_spans") == [
        (0, []),
        (1, [(700_000, 700_020)]),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", "one"]])
def test_removes_nothing_when_input_has_no_full_window(spark, texts):
    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, texts)), "n_removed"
    ) == [(0,)] * len(texts)


def test_query_matches_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    result_df = substring_dedup(spark, str(sample_dir)).drop("shared_length")
    assert_same_rows(
        result_df, run_reference_sql("repeated_window_removal", sample_dir)
    )
