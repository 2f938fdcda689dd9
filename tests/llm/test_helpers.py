"""Tests for the helpers shared by the operators, including word splitting, chunking, sharding and checkpointing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm.arrays import label_components, mix64, make_records
from lakemart.llm.batches import iter_chunks
from lakemart.llm.packets import PACKET_SCHEMA, Shards
from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import deduplicate_documents
from lakemart.llm.words import Words
from tests.llm.support import make_documents_df, split_words
from tests.support import create_dataframe, collect_sorted_rows

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@thorough_settings
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([*"ab\0 \n\x0b\xa0é", "a" * 7, "a" * 47])).map(
            "".join
        )
    )
)
def test_word_splitting_and_hashing(texts):
    words = Words(pa.array(["skipped", *texts], pa.string()).slice(1))
    decoded_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert list(zip(words.rows, decoded_words)) == [
        (row, word) for row, text in enumerate(texts) for word in split_words(text)
    ]
    hashes = words.hashes().tolist()
    assert (
        len(set(decoded_words))
        == len(set(hashes))
        == len(set(zip(decoded_words, hashes)))
    )


@thorough_settings
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_labels_connected_components_with_min_node_id(edges):
    expected = list(range(20))
    for a, b in edges * 20:
        expected[a] = expected[b] = min(expected[a], expected[b])
    assert (
        label_components(*np.array(edges, np.int64).reshape(-1, 2).T, 20).tolist()
        == expected
    )


def test_chunks_preserve_rows_and_exceed_size_limit_by_at_most_one_row():
    texts = ["abcd"] * 5 + [None, "x" * 50, "", "abcd"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})], "text", 10)
    ]
    assert sum(chunks, []) == texts and all(
        sum(len(text or "") for text in chunk[:-1]) < 10 for chunk in chunks
    )


@pytest.mark.parametrize("step_bits", [11, 2])
def test_routes_records_to_shards_in_single_or_multiple_steps(spark, step_bits):
    shards = Shards(
        np.dtype([("key", "u8"), ("value", "i4")]), bits=5, step_bits=step_bits
    )

    def pack_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield shards.pack(
                make_records(shards.dtype, key=mix64(values % 900), value=values)
            )

    def unpack_and_check_shard(packets):
        records = shards.unpack(packets)
        assert (records["key"] == mix64(records["value"] % 900)).all()
        assert set((records["key"] >> np.uint64(59)).tolist()) == set(
            packets["shard"].to_pylist()
        )
        return pa.table({"values": pa.array([records["value"].tolist()])})

    packets_df = spark.range(5000, numPartitions=4).mapInArrow(
        pack_batches, PACKET_SCHEMA
    )
    shard_rows = (
        shards.group(packets_df)
        .applyInArrow(unpack_and_check_shard, "values array<bigint>")
        .collect()
    )
    assert len(shard_rows) == 32 and sorted(
        value for (values,) in shard_rows for value in values
    ) == list(range(5000))


def test_checkpoint_counts_rows_and_discards_only_its_own_files(spark):
    first = Checkpoint(spark.range(10))
    second = Checkpoint(spark.range(3))
    checkpoint_dir = Path(first.rows.inputFiles()[0].removeprefix("file://")).parent
    first.discard()
    assert (first.size, checkpoint_dir.exists(), second.rows.count()) == (10, False, 3)


def test_deduplication_is_noop_for_unique_ids_and_breaks_ties_by_other_columns(spark):
    docs = make_documents_df(spark, ["a", "a"])
    assert deduplicate_documents(docs) is docs
    duplicates_df = create_dataframe(
        spark,
        "doc_id bigint, text string, lang string",
        [(1, "b", "fr"), (1, "b", "de"), (1, "a", "aa")],
    )
    assert collect_sorted_rows(deduplicate_documents(duplicates_df)) == [(1, "b", "de")]
