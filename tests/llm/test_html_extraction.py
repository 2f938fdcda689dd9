"""Tests for HTML block parsing, the LSTM, and main text extraction on unseen layouts. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm.html_blocks import VECTOR_SIZE, featurize_blocks, parse_blocks
from lakemart.llm.html_extraction import MainTextExtractor
from lakemart.llm.lstm import SequenceLabeller
from lakemart.llm.tables import SCHEMAS, read_table
from tests.llm.support import generate_text, with_extra_columns
from tests.support import create_dataframe, collect_sorted_rows

MENU = "<ul><li><a href='/'>Home</a><li><a href='/w'>World news</a><li><a href='/s'>Sport</a></ul>"

# Hand-written page templates. {title} and {body} form the article; each {other} is boilerplate in the same language.
LAYOUTS = {
    "semantic": f"""<header><h1><a href='/'>The Daily Invention</a></h1><nav>{MENU}</nav></header>
        <main><article><header><h1>{{title}}</h1></header>{{body}}<aside><p>{{other}}</p></aside>
        <footer>Filed under <a href='/t'>tests</a></footer></article>
        <section id='comments'><h2>Comments</h2><article><p>{{other}}</p></article></section></main>
        <footer><p>{{other}}</p></footer>""",
    "named": f"""<body class='has-sidebar'><div class='cookieBanner'>{{other}} <button>OK</button></div>
        <div id='top-menu'>{MENU}</div><div class='row'><div class='post-body'><h1>{{title}}</h1>
        <div class='ad-slot'>{{other}}</div>{{body}}</div><div class='sidebar'><h3>About</h3><p>{{other}}</p></div>
        </div><div class='comment'><div class='text'><p>{{other}}</p><p>{{other}}</p></div></div>
        <form><p>{{other}}</p><input></form><div id='footer'>{{other}}</div>""",
    "anonymous": f"""<div class='x1'>{MENU}</div><div class='x2'>{{other}}</div><div class='x3'><h1>{{title}}</h1>
        {{body}}</div><div class='x4'><h3>More</h3>{MENU}</div>
        <div class='x5'><div><b>ann</b><p>{{other}}</p></div><div><b>bo</b><p>{{other}}</p></div></div>
        <div class='x6'>&copy; 2020 Nobody</div>""",
    "table": f"<table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}</td></tr></table><center>&copy; Nobody</center>",
}


@pytest.fixture(scope="module")
def pages(spark, data_dir):
    return read_table(spark, str(data_dir / "sf0.1"), "pages")


@pytest.fixture(scope="module")
def extractor(pages):
    return MainTextExtractor.fit(pages)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a &amp;amp; <b>b</b>c\n\t&#233;&nbsp;<p> d<br>e<br> <br>f",
            ["a &amp; bc é", "d e", "f"],
        ),
        (
            "<title>t</title><script>s = '</p><p>'</script><style>p{}</style><!-- <p>c -->a<div>b</div>c",
            [*"abc"],
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<div style='display: none'><p>x</div>c",
            ["ab", "c"],
        ),
        (
            "<![if odd]><![strange[ x ]]></div></p>1 < 2<ul><li>a<li>b",
            ["1 < 2", "a", "b"],
        ),
    ],
)
def test_parses_visible_text_into_blocks(page, expected):
    assert [block.text for block in parse_blocks(page)] == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! [ -- &# & ; ' = / p div li br svg h1 a hidden 99999999999".split()
            + [" "]
        )
    )
)
def test_parses_and_featurizes_arbitrary_markup(fragments):
    blocks = parse_blocks("".join(fragments))
    vectors = featurize_blocks([blocks, []])
    assert vectors.shape == (len(blocks), VECTOR_SIZE) and np.isfinite(vectors).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float)
        for name, values in SequenceLabeller.untrained(3, 2, rng).weights.items()
    }
    model = SequenceLabeller(weights)
    lengths = np.array([2, 5, 0, 1, 5])
    inputs = rng.normal(size=(13, 3))
    labels = rng.integers(0, 2, 13)

    def compute_perturbed_loss(name, index, delta):
        weights[name][index] += delta
        loss = -np.log(np.abs(1 - labels - model.probabilities(inputs, lengths))).mean()
        weights[name][index] -= delta
        return loss

    for name, gradient in model.gradients(inputs, lengths, labels).items():
        for index in np.ndindex(gradient.shape):
            numerical_gradient = (
                compute_perturbed_loss(name, index, 1e-6)
                - compute_perturbed_loss(name, index, -1e-6)
            ) / 2e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-7)


def test_labeller_learns_bidirectional_context():
    rng = np.random.default_rng(1)
    markers = [rng.random(rng.integers(3, 15)) < 0.2 for _ in range(900)]
    span_labels = [
        (np.cumsum(row) > 0) & (np.cumsum(row[::-1])[::-1] > 0) for row in markers
    ]
    inputs = [row[:, None].astype(np.float32) for row in markers]
    model = SequenceLabeller.fit(inputs[:800], span_labels[:800], width=6)
    probabilities = model.probabilities(
        np.concatenate(inputs[800:]), np.array([len(row) for row in markers[800:]])
    )
    assert ((probabilities > 0.5) == np.concatenate(span_labels[800:])).mean() > 0.99


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(extractor, layout):
    rng, exact_matches = random.Random(1), 0
    for _ in range(40):
        title = generate_text(rng, 6)
        elements = [
            ("p", generate_text(rng, rng.randint(15, 90)) + ".")
            for _ in range(rng.randint(2, 8))
        ]
        elements.insert(
            1, (rng.choice(["h2", "blockquote", "p"]), generate_text(rng, 4))
        )
        body = "".join(f"<{tag}>{text}</{tag}>" for tag, text in elements)
        page = LAYOUTS[layout].format(
            title=title, body=body, other=generate_text(rng, rng.randint(8, 40)) + "."
        )
        exact_matches += extractor.main_texts(pa.array([page]))[0].as_py() == "\n".join(
            [title, *(text for _, text in elements)]
        )
    assert exact_matches >= 38


def test_extracts_exact_article_text_from_sample_pages(extractor, pages):
    for row in extractor.extract(pages).collect():
        article = re.search("<article>(.*?)</article>", row.html, re.DOTALL)[1]
        blocks = [
            html.unescape(re.sub("<[^>]*>", " ", part)).split()
            for part in re.split("</?(?:p|h1)>", article)
        ]
        expected = "\n".join(" ".join(words) for words in blocks if words)
        assert (row.text, row.n_chars) == (expected, len(expected))


def test_handles_edge_case_pages(spark, extractor):
    sentence = "A sentence that is long enough to be running text, with an 😀 in it."
    long_page = f"<article>{f'<p>{sentence}' * 20_000}"
    nested_page = f"{'<div>' * 50_000}<article><p>{sentence}"
    rows = [
        (None, None, None),
        (1, "u", ""),
        (1, "u", ""),
        (2, "u", f"<nav>{MENU}"),
        (3, "u", long_page),
        (4, "u", nested_page),
    ]
    result = extractor.extract(
        with_extra_columns(
            create_dataframe(spark, SCHEMAS["pages"], rows), "text", "n_chars"
        )
    )
    expected_lengths = [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 0),
        (3, 20_000 * (len(sentence) + 1) - 1),
        (4, len(sentence)),
    ]
    assert collect_sorted_rows(result, "page_id", "n_chars") == expected_lengths


def test_handles_empty_input(spark):
    empty_df = create_dataframe(spark, SCHEMAS["pages"], [])
    assert (
        MainTextExtractor.fit(empty_df, composed_pages=20).extract(empty_df).collect()
        == []
    )
