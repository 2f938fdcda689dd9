"""Tests that pigeonhole matching agrees with a brute-force comparison of all benchmark items and documents."""

import random
import weakref

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm.decontamination import (
    ContaminationRules,
    PieceIndex,
    find_contamination,
    min_substring_edit_distance,
)
from lakemart.llm.queries import benchmark_decontamination
from lakemart.llm.tables import SCHEMAS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df_with_ids,
)
from tests.support import create_dataframe, get_executed_plan, collect_sorted_rows

# Synthetic benchmark item.
QUESTION = "Which river flows through the old town and ends in the northern sea?"


def items(spark, rows):
    return create_dataframe(spark, SCHEMAS["benchmark"], rows)


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_bytes", [10**6, 700])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    rng = random.Random(2)
    benchmark_texts = [
        generate_text(rng, size) for size in (5, 8, 9, 12, 16, 20, 20, 33, 70)
    ]
    edited_items = [
        apply_random_edits(rng, item, rng.randint(0, len(item.split()) // 2))
        for item in benchmark_texts * 16
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 20]))} {item} {generate_text(rng, rng.choice([0, 20]))}"
        for item in edited_items
    ]
    texts += [
        f"{edited_items[6]} {benchmark_texts[3]} {benchmark_texts[6]}",
        benchmark_texts[7][:80],
        benchmark_texts[7][80:],
    ]
    whole_item_rules = ContaminationRules(excerpt_words=1000)
    result = collect_by_id(
        find_contamination(
            make_documents_df(spark, texts),
            items(spark, enumerate(benchmark_texts)),
            whole_item_rules,
            block_bytes,
        )
    )
    max_edits = [
        max(0, min(len(item.split()) // 4, len(item.split()) - 8))
        for item in benchmark_texts
    ]
    for doc_id, text in enumerate(texts):
        distances = [
            reference_edit_distance(item.split(), text.split())
            for item in benchmark_texts
        ]
        assert result[doc_id].matches == [
            (i, edits) for i, edits in enumerate(distances) if edits <= max_edits[i]
        ]
    assert 40 < sum(row.contaminated for row in result.values()) < 110


def test_keeps_one_block_index_in_memory_at_a_time(spark, monkeypatch):
    live_indexes, live_counts = weakref.WeakSet(), []

    def make_tracked_index(*args):
        live_indexes.add(index := PieceIndex(*args))
        live_counts.append(len(live_indexes))
        return index

    monkeypatch.setattr("lakemart.llm.decontamination.PieceIndex", make_tracked_index)
    rng = random.Random(3)
    benchmark_texts = [generate_text(rng, 20) for _ in range(12)]
    block_bytes = sum(map(len, benchmark_texts)) // 3 + 1
    result = find_contamination(
        make_documents_df(spark, benchmark_texts),
        items(spark, enumerate(benchmark_texts)),
        block_bytes=block_bytes,
    )
    assert collect_sorted_rows(result, "doc_id", "matches") == [
        (i, [(i, 0)]) for i in range(12)
    ]
    assert live_counts == [1, 1, 1]
    assert result._jdf.queryExecution().analyzed().toString().count("apply(") == 1


@pytest.mark.parametrize("error_rate", [0, 0.25])
def test_flags_any_13_gram_overlap_but_not_12_gram(spark, error_rate):
    words = [f"w{i}" for i in range(50)]
    texts = [
        f"before {' '.join(words[start : start + size])} after"
        for start in range(38)
        for size in (12, 13)
    ]
    result = find_contamination(
        make_documents_df(spark, texts),
        items(spark, [(1, " ".join(words))]),
        ContaminationRules(error_rate),
    )
    assert collect_sorted_rows(result, "doc_id", "contaminated") == [
        (doc_id, doc_id % 2 == 1) for doc_id in range(len(texts))
    ]


def test_ignores_case_punctuation_whitespace_and_character_width(spark):
    cjk_text = "哪一条河流经过老城并且流入北方的海"
    texts = [
        "Q: WHICH river — flows\nthrough the “old” ｔｏｗｎ, and ends in the northern sea",
        f"问题：{cjk_text.replace('老', '古')}？",
        "Which river is the longest, and which town lies on the northern sea?",
    ]
    result = find_contamination(
        make_documents_df(spark, texts), items(spark, [(1, QUESTION), (2, cjk_text)])
    )
    assert collect_sorted_rows(result, "doc_id", "matches") == [
        (0, [(1, 0)]),
        (1, [(2, 1)]),
        (2, []),
    ]


def test_handles_edge_case_documents_and_benchmark_items(spark):
    benchmark_df = items(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, "?!"),
            (4, "word"),
        ],
    )
    rows = (
        [(7, text) for text in EDGE_CASE_TEXTS]
        + [(None, QUESTION)] * 2
        + [(8, "filler " * 400_000 + QUESTION)]
    )
    result = find_contamination(
        with_extra_columns(
            make_documents_df_with_ids(spark, rows),
            "matches",
            "contaminated",
            "item_id",
        ),
        benchmark_df,
    )
    contaminated_fields = ([(None, 0), (1, 0)], True)
    expected = (
        [(None, *contaminated_fields)] * 2
        + [(7, [], False)] * len(EDGE_CASE_TEXTS)
        + [(8, *contaminated_fields)]
    )
    assert collect_sorted_rows(result, "doc_id", "matches", "contaminated") == expected


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            make_documents_df(spark, []), items(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        find_contamination(make_documents_df(spark, [QUESTION]), items(spark, [])),
        "contaminated",
    ) == [(False,)]


def test_query_flags_all_exact_matches_without_shuffle(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    benchmark_texts = [row["text"] for row in read_sample_rows(source_dir, "benchmark")]
    exact_match_ids = {
        row["doc_id"]
        for row in read_sample_rows(source_dir, "documents")
        if any(item in row["text"] for item in benchmark_texts)
    }
    result = benchmark_decontamination(spark, str(source_dir))
    flagged_ids = {
        doc_id for doc_id, row in collect_by_id(result).items() if row.contaminated
    }
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 2 * len(exact_match_ids)
    )
    assert "Exchange" not in get_executed_plan(result)
