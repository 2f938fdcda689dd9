"""Test the base rules against a brute-force reference and the sharded language model against a dict-based one."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakemart.llm.kneser_ney import BigramModel
from lakemart.llm.packets import Shards
from lakemart.llm.quality_rules import apply_base_rules, judge_quality
from lakemart.llm.queries import perplexity_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
    make_documents_df_with_ids,
    split_words,
)
from tests.support import create_dataframe, collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_documents_df_with_lang(spark, rows):
    return create_dataframe(
        spark, "doc_id bigint, text string, lang string", rows
    ).repartition(3)


def compute_expected_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def build_discount_function(counts):
    count_of_counts = Counter(counts)
    scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    discounts = [0] + [
        count
        - (count + 1) * scale * count_of_counts[count + 1] / count_of_counts[count]
        for count in (1, 2, 3)
    ]
    return lambda count: discounts[min(count, 3)]


def compute_expected_perplexities(texts):
    sequences = [[None, *split_words(text)] for text in texts]
    bigram_counts = defaultdict(Counter)
    for sequence in sequences:
        for context, word in zip(sequence, sequence[1:]):
            bigram_counts[context][word] += 1
    continuation_counts = Counter(
        word for counts in bigram_counts.values() for word in counts
    )
    discount = build_discount_function(
        count for counts in bigram_counts.values() for count in counts.values()
    )
    unigram_discount = build_discount_function(continuation_counts.values())
    uniform_mass = sum(map(unigram_discount, continuation_counts.values())) / len(
        continuation_counts
    )

    def compute_leave_one_out_prob(context, word):
        remaining = bigram_counts[context] - Counter([word])
        n_contexts = continuation_counts[word] - (word not in remaining)
        backoff_prob = (
            n_contexts - unigram_discount(n_contexts) + uniform_mass
        ) / continuation_counts.total()
        if not remaining:
            return backoff_prob
        return (
            remaining[word]
            - discount(remaining[word])
            + sum(map(discount, remaining.values())) * backoff_prob
        ) / remaining.total()

    log_probs = [
        [
            math.log(compute_leave_one_out_prob(*bigram))
            for bigram in zip(sequence, sequence[1:])
        ]
        for sequence in sequences
    ]
    return [math.exp(-sum(values) / len(values)) for values in log_probs]


def test_base_rules_match_brute_force(spark):
    rng = random.Random(3)
    parts = ["a ", "é ", "a\n", "a\n", " \n", "\n", "#*$ ", "<b>&|%\r\n", "\xa0\x1c "]
    texts = [
        "".join(rng.choices(parts, [9, 9, *[1] * 7], k=rng.randint(0, 90)))
        for _ in range(300)
    ] + EDGE_CASE_TEXTS
    actual = collect_sorted_rows(
        apply_base_rules(make_documents_df(spark, texts)), "doc_id", *BASE_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_expected_base_metrics(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize("max_frequent", [0, 100, 10**6])
def test_perplexities_match_reference_for_any_broadcast_limit(spark, max_frequent):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(120)]
    model = BigramModel.count(
        make_documents_df(spark, [*texts, None, " "]), max_frequent
    )
    assert len(model.frequent.columns["key"]) <= max_frequent
    assert (
        len(model.ranks.columns["key"])
        == len(model.frequent_words.columns["key"]) - 1
        <= max_frequent
    )
    actual = [
        perplexity
        for _, perplexity in collect_sorted_rows(
            model.perplexities(), "doc_id", "perplexity"
        )
    ]
    assert actual == pytest.approx(compute_expected_perplexities(texts), rel=1e-3)


def test_large_vocabulary_has_no_key_collisions(spark):
    rng = random.Random(7)
    # Synthetic gibberish: 30,000 words that occur once each, so all these texts have the same perplexity.
    gibberish_texts = [
        " ".join(f"junk{doc_id}x{i}" for i in range(100)) for doc_id in range(300)
    ]
    texts = gibberish_texts + [
        generate_text(rng, rng.randint(1, 80)) for _ in range(120)
    ]
    model = BigramModel.count(make_documents_df(spark, texts), max_frequent=500)
    actual = [
        perplexity
        for _, perplexity in collect_sorted_rows(
            model.perplexities(), "doc_id", "perplexity"
        )
    ]
    assert len(set(actual[: len(gibberish_texts)])) == 1
    assert actual == pytest.approx(compute_expected_perplexities(texts), rel=1e-3)


def test_perplexities_match_reference_with_arbitrary_ids_and_two_stage_sharding(
    spark, monkeypatch
):
    monkeypatch.setattr(
        Shards,
        "holding",
        classmethod(lambda cls, dtype, _: cls(dtype, bits=4, step_bits=2)),
    )
    rng = random.Random(8)
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(-20, 20),
            *(rng.getrandbits(64) - 2**63 for _ in range(80)),
        }
    )
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in ids]
    model = BigramModel.count(
        make_documents_df_with_ids(spark, zip(ids, texts)), max_frequent=400
    )
    actual = dict(collect_sorted_rows(model.perplexities(), "doc_id", "perplexity"))
    assert actual == pytest.approx(
        dict(zip(ids, compute_expected_perplexities(texts))), rel=1e-3
    )


def test_scoring_shuffle_size_is_bounded_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch
):
    rng = random.Random(9)
    # Synthetic texts that alternate between one of 50 frequent words and a rare word.
    texts = [
        " ".join(
            f"w{rng.randrange(50)} rare{rng.randrange(10_000)}" for _ in range(200)
        )
        for _ in range(200)
    ]
    model = BigramModel.count(make_documents_df(spark, texts), max_frequent=200)
    original_group = Shards.group
    shuffle_sizes = []

    def record_size_and_group(shards, packets, reduce=None):
        shuffle_sizes.append(packets.agg(F.sum(F.length("packet"))).first()[0] or 0)
        return original_group(shards, packets, reduce)

    monkeypatch.setattr(Shards, "group", record_size_and_group)
    assert model.perplexities().count() == len(texts)
    assert sum(shuffle_sizes) < 1.5 * sum(map(len, texts))


def test_perplexity_thresholds_are_computed_per_language(spark):
    rng = random.Random(5)

    def generate_uniform_text(vocab_size, prefix):
        return " ".join(f"{prefix}{rng.randrange(vocab_size)}" for _ in range(120))

    # Templated texts in which only every seventh word varies.
    templated_texts = [
        " ".join(f"form{i}" if i % 7 else rng.choice("xy") for i in range(120))
        for _ in range(30)
    ]
    rows = [(generate_text(rng, 120), "rich") for _ in range(300)] + [
        (generate_uniform_text(12, "w"), None) for _ in range(100)
    ]
    rows += [
        (generate_uniform_text(10**9, "junk"), "rich"),
        (generate_text(rng, 120), None),
        *((text, "rich") for text in templated_texts),
    ]
    rows_by_id = collect_by_id(
        judge_quality(
            make_documents_df_with_lang(
                spark, [(doc_id, *row) for doc_id, row in enumerate(rows)]
            )
        )
    )
    assert not any(row.base_failed for row in rows_by_id.values())
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == set(range(400))
    assert (
        rows_by_id[401].max_perplexity
        < rows_by_id[401].perplexity
        < rows_by_id[400].max_perplexity
        < rows_by_id[400].perplexity
    )
    assert rows_by_id[402].perplexity < rows_by_id[402].min_perplexity


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rng = random.Random(6)
    text = generate_text(rng, 50)
    long_text = generate_text(rng, 900_000)
    rows = [
        (doc_id, edge_case_text, None)
        for doc_id, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, text, "en"),
        (-1, text, "en"),
        (-1, text, "en"),
        (-2, long_text, "xx"),
    ]
    rows_by_id = collect_by_id(
        judge_quality(
            with_extra_columns(
                make_documents_df_with_lang(spark, rows), "kept", "n_words", "language"
            )
        )
    )
    assert {doc_id for doc_id, row in rows_by_id.items() if row.kept} == {None, -1, -2}
    assert (
        rows_by_id[None].perplexity,
        rows_by_id[0].perplexity,
        rows_by_id[0].language,
    ) == (None, None, "extra")


def test_empty_input_returns_no_rows(spark):
    assert judge_quality(make_documents_df_with_lang(spark, [])).collect() == []


def test_query_keeps_high_quality_documents_and_rejects_more_than_base_rules(
    spark, data_dir
):
    sample_dir = data_dir / "sf0.01"
    rows_by_id = collect_by_id(perplexity_rules(spark, str(sample_dir)))
    for row in read_sample_rows(sample_dir, "documents"):
        assert tuple(
            rows_by_id[row["doc_id"]][name] for name in BASE_COLUMNS
        ) == compute_expected_base_metrics(row["text"])
    kept_by_label = defaultdict(list)
    for row in read_sample_rows(sample_dir, "labels"):
        if not rows_by_id[row["doc_id"]].base_failed:
            kept_by_label[row["quality"]].append(rows_by_id[row["doc_id"]].kept)
    assert sum(kept_by_label[1]) >= 0.98 * len(kept_by_label[1]) and sum(
        kept_by_label[0]
    ) <= 0.8 * len(kept_by_label[0])
