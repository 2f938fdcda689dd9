"""Tests that each pipeline stage's changes propagate downstream, using a synthetic corpus with injected bad records."""

import random

import pytest

from corpus_pipeline import STAGES, run
from lakemart.llm.bpe import BpeTokenizer, read_ranks
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import SCHEMAS, read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    apply_random_edits,
    generate_text,
    with_extra_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

FOOTER = "ba ce di fo gu ha je ki lo mu"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the source tables and return their directory and the expected output texts keyed by doc_id."""
    rng = random.Random(1)
    source_dir = tmp_path_factory.mktemp("corpus")
    benchmark_text = generate_text(rng, 30)
    clean_texts = {doc_id: generate_text(rng, 200) for doc_id in range(80)} | {
        80: f"{generate_text(rng, 200)}\n{FOOTER}"
    }
    low_quality_texts = {
        doc_id: generate_text(rng, 200).replace(" ", "@@ ")
        for doc_id in range(100, 140)
    }
    text_before_footer = generate_text(rng, 200)
    injected_texts = {
        200: f"{text_before_footer}\n{FOOTER}",
        201: clean_texts[1],
        202: apply_random_edits(rng, clean_texts[2], 2),
        203: f"{generate_text(rng, 100)} {apply_random_edits(rng, benchmark_text, 3)} {generate_text(rng, 100)}",
    }
    tables = {
        "documents": [
            (doc_id, text, "en", "web", len(text))
            for doc_id, text in (
                clean_texts | low_quality_texts | injected_texts
            ).items()
        ],
        "labels": [
            (doc_id, int(doc_id in clean_texts), 0)
            for doc_id in clean_texts | low_quality_texts
        ],
        "benchmark": [(1, benchmark_text)],
    }
    for name, rows in tables.items():
        create_dataframe(spark, SCHEMAS[name], rows).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
    return str(source_dir), clean_texts | {200: text_before_footer}


def test_removes_bad_records_and_tokenizes_clean_documents(spark, corpus):
    source_dir, expected = corpus
    result = collect_by_id(run(spark, source_dir))
    tokenizer = BpeTokenizer(read_ranks())
    assert {
        doc_id: tokenizer.decode(row.token_ids).decode()
        for doc_id, row in result.items()
    } == expected
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in result.values()
    )


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, corpus, name, stage):
    source_dir, expected = corpus
    text = generate_text(random.Random(2), 200)
    long_text = generate_text(random.Random(3), 300_000)
    rows = [
        (1000 + i, edge_case_text, None, None, None)
        for i, edge_case_text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ]
    rows += [
        (None, None, None, None, None),
        (None, expected[0], None, None, None),
        *[(-1, text, None, None, 0)] * 2,
    ]
    docs = read_table(spark, source_dir, "documents").union(
        create_dataframe(spark, SCHEMAS["documents"], rows)
    )
    docs = with_extra_columns(
        docs, "row", "score", "kept", "n_dropped", "contaminated", "token_ids"
    )
    result = Checkpoint(stage(spark, docs, source_dir)).rows

    assert result.filter("doc_id = -1").count() == (1 if "dedup" in name else 2)
    assert result.filter("doc_id IS NULL").count() == (
        1 if name == "quality_classifier" else 2
    )
    assert result.filter(f"doc_id = {1000 + len(EDGE_CASE_TEXTS)}").count() == 1
    if name == "line_dedup":
        assert result.filter("NOT n_chars <=> length(text)").count() == 0
    if name != "bpe_encoding":
        assert result.dtypes == docs.dtypes and set(
            collect_sorted_rows(result, *docs.columns[5:])
        ) == {("extra",) * 6}


@pytest.mark.parametrize("name, stage", STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    assert (
        stage(
            spark, create_dataframe(spark, SCHEMAS["documents"], []), corpus[0]
        ).collect()
        == []
    )
