"""Tests that the Chosen Path similarity join finds the same connected components as an all-pairs comparison."""

import itertools
import random

import pytest

from lakemart.llm.chosen_path import ChosenPathForest
from lakemart.llm.near_dedup import find_near_duplicates
from lakemart.llm.queries import near_dedup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df_with_ids,
    split_words,
)
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(texts, shingle_size, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, 1))
            }
            - {()}
        )
    component_ids = list(range(len(shingle_sets)))
    for a, b in itertools.combinations(range(len(shingle_sets)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if component_ids[a] != component_ids[b]
            else 0
        )
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(component_ids)
    ]


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_pairs_chains_and_duplicates_near_threshold_match_brute_force(
    spark, size, percent
):
    rng = random.Random(size)
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 5))
        for base in [generate_text(rng, 100) for _ in range(80)]
        for _ in range(4)
    ]
    texts += itertools.accumulate(
        range(25),
        lambda text, _: apply_random_edits(rng, text, 2),
        initial=generate_text(rng, 120),
    )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two words",
        "two\tWORDS ",
        "É a",
        "é a",
    ]
    rng.shuffle(texts)
    result = find_near_duplicates(make_documents_df(spark, texts), size, percent / 100)
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == brute_force_near_dedup(
        texts, size, percent
    )


@pytest.mark.parametrize("max_task_links", [10, 10**6])
def test_tiled_comparison_of_large_groups_matches_brute_force(
    spark, monkeypatch, max_task_links
):
    monkeypatch.setattr("lakemart.llm.near_dedup.MAX_TASK_LINKS", max_task_links)
    rng = random.Random(1)
    base = generate_text(rng, 120)
    variant = apply_random_edits(rng, base, 6)
    texts = [
        apply_random_edits(rng, source_text, rng.randint(1, 7))
        for source_text in [base] * 400 + [variant] * 150
    ] + [base] * 100
    texts += [f"{base} {generate_text(rng, 25)}" for _ in range(80)]
    texts += [apply_random_edits(rng, text, 1) for text in rng.sample(texts, 60)]
    rng.shuffle(texts)
    result = find_near_duplicates(
        make_documents_df(spark, texts), 3, 0.85, tile_shingles=40_000
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == brute_force_near_dedup(
        texts, 3, 85
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{pair_id}-{i}" for i in range(size))
        for pair_id in range(600)
        for size in (102, 87 - pair_id % 2)
    ]
    result = collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, texts), 3, 0.85), "doc_id", "kept"
    )
    assert [doc_id for doc_id, is_kept in result if not is_kept] == list(
        range(1, 1200, 4)
    )


def test_handles_duplicate_and_null_ids_long_texts_and_column_name_collisions(spark):
    long_text = " ".join(map(str, range(600_000)))
    docs = make_documents_df_with_ids(
        spark,
        [
            (-5, long_text),
            (-5, long_text),
            (2, None),
            (2, f"{long_text} more"),
            (None, "a b"),
            (3, "a b"),
        ],
    )
    result = find_near_duplicates(
        with_extra_columns(docs, "kept", "component_id", "cluster", "size")
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS, "cluster") == [
        (None, None, None, True, "extra"),
        (-5, 599_996, -5, True, "extra"),
        (2, 599_997, -5, False, "extra"),
        (3, 1, 3, True, "extra"),
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        1
        == ChosenPathForest(1.0).trees
        < ChosenPathForest(0.85, 0.9).trees
        < ChosenPathForest(0.85).trees
        < ChosenPathForest(0.8).trees
    )
    with pytest.raises(ValueError, match="similarity"):
        ChosenPathForest(0.3)


def test_query_matches_brute_force(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    texts = [
        row["text"]
        for row in sorted(
            read_sample_rows(source_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_rows(
        near_dedup(spark, str(source_dir))
    ) == brute_force_near_dedup(texts, 3, 85)
