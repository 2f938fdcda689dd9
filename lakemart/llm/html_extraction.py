"""Extract the main text of web pages by classifying their blocks with a recurrent sequence labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). A
bidirectional LSTM classifies each leaf block in the context of the whole page, using tag path and hashed word
features. It is trained on sampled pages with unambiguous markup and on synthetic pages generated from sampled text.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.batches import map_chunks
from lakemart.llm.html_blocks import (
    BOILERPLATE_MASK,
    Block,
    featurize_blocks,
    kind_mask,
    find_main_container,
    parse_blocks,
)
from lakemart.llm.html_layouts import generate_page
from lakemart.llm.lstm import SequenceLabeller
from lakemart.llm.tables import or_empty
from lakemart.llm.training import sample_by_hash

# Training set limits. Oversized pages are excluded from training but still go through extraction.
MAX_SAMPLE_PAGES = 200
MAX_SAMPLE_PAGE_BYTES = 256 << 10
SYNTHETIC_PAGE_COUNT = 2500

# Fallback text for synthetic pages when the sample has no usable snippets.
_FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit. " * 20


@dataclass(frozen=True)
class MainTextExtractor:
    labeller: SequenceLabeller

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = MAX_SAMPLE_PAGES,
        composed_pages: int = SYNTHETIC_PAGE_COUNT,
    ) -> MainTextExtractor:
        """Train on up to ``max_pages`` pages sampled from the ``html`` column. The DataFrame may be empty."""
        eligible_pages = pages.select("html").filter(
            F.octet_length("html") <= MAX_SAMPLE_PAGE_BYTES
        )
        sample = sample_by_hash(
            eligible_pages, F.xxhash64("html"), pages.count(), max_pages
        ).collect()
        parsed_pages = [
            parse_blocks(html) for html in dict.fromkeys(row.html for row in sample)
        ]
        snippets = [
            block.text
            for blocks in parsed_pages
            for block in blocks
            if len(block.text) > 100
        ] or [_FILLER]
        rng = random.Random(0)
        examples = [(blocks, _labels_from_markup(blocks)) for blocks in parsed_pages]
        examples += [generate_page(rng, snippets) for _ in range(composed_pages)]
        examples = [
            (blocks, np.array(labels, np.float32))
            for blocks, labels in examples
            if labels
        ]
        page_ends = np.cumsum([len(blocks) for blocks, _ in examples])
        features = np.split(
            featurize_blocks([blocks for blocks, _ in examples]), page_ends[:-1]
        )
        return cls(SequenceLabeller.fit(features, [labels for _, labels in examples]))

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the article ``text`` extracted from the full ``html``, one line per block, and its length ``n_chars``.

        The text is empty if the page is null or has no article. Malformed HTML is parsed on a best-effort basis.
        """
        extracted = pages.withColumn(
            "text", map_chunks(self.main_texts, or_empty("html"), "string")
        )
        return extracted.withColumn("n_chars", F.length("text").cast("bigint"))

    def main_texts(self, html_batch: pa.Array) -> pa.Array:
        pages = [parse_blocks(html) for html in html_batch.to_pylist()]
        lengths = np.array([len(blocks) for blocks in pages])
        is_main = np.split(
            self.labeller.probabilities(featurize_blocks(pages), lengths) >= 0.5,
            np.cumsum(lengths)[:-1],
        )
        main_blocks = map(itertools.compress, pages, is_main)
        return pa.array(
            ["\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )


def _labels_from_markup(blocks: Sequence[Block]) -> list[float]:
    """Derive block labels from markup, NaN where ambiguous. Return [] unless the main text is marked as an article."""
    main_container, _ = find_main_container(blocks)
    if (
        main_container is None
        or main_container.path & BOILERPLATE_MASK
        or not main_container.path & kind_mask("article")
    ):
        return []

    def label_block(block: Block) -> float:
        if block.element.path & BOILERPLATE_MASK or not block.element.path & kind_mask(
            "article", "headline"
        ):
            return 0.0
        return 1.0 if block.element.container is main_container else np.nan

    return [label_block(block) for block in blocks]
