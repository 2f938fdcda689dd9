"""Compression-based toxicity scoring: toxic windows compress better with the toxic dictionary than the non-toxic one.

Toxic and non-toxic text differ in about 1% of words, far less than the random variation between two dictionaries of
common phrases. Each dictionary is therefore trained to hold only the discriminative terms of its class, and each term
is encoded as an eight-byte hash before compression. A match then saves the same number of bytes for a short insult as
for a long one, and never starts in the middle of a harmless word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from lakemart.llm.arrays import mix64, run_starts
from lakemart.llm.batches import map_chunks, iter_chunks
from lakemart.llm.compression import compressed_sizes, split_into_windows
from lakemart.llm.tables import or_empty
from lakemart.llm.training import Calibration, LabelledSample
from lakemart.llm.words import WHITE_SPACE_AND_PUNCTUATION, Words

TOXICITY_THRESHOLD = 0.5

WINDOW_WORDS = 24
MAX_DICTIONARY_TERMS = 8192

# Each word yields two terms: the word itself and a stem of this many bytes, which also matches unseen word forms.
STEM_BYTES = 5

# A term is added to a dictionary if it reaches this odds ratio for its class and a minimum log-likelihood ratio (LLR).
# The LLR threshold is selected from these candidates by cross-validation.
_MIN_ODDS_RATIO = 10
_EVIDENCE_LEVELS = (6.0, 10.0, 18.0)

# Compression gains, in bytes, at which windows are counted. Calibration learns the weights of these thresholds.
_GAIN_THRESHOLDS = (3, 8, 16)

# zstandard stores a block uncompressed if it would save only a few bytes. Compressible padding exposes small gains.
_PADDING = bytes(32)
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": 6,
    "search_log": 3,
    "hash_log": 17,
    "chain_log": 16,
}


@dataclass(frozen=True)
class ToxicityClassifier:
    ordinary: bytes
    toxic: bytes
    calibration: Calibration

    @classmethod
    def fit(cls, sample: LabelledSample) -> ToxicityClassifier:
        """Train on texts labelled 1 for toxic and 0 for non-toxic."""
        usage = _TermUsage(sample)
        features_by_llr = {
            min_llr: np.zeros((len(sample.labels), 2 * len(_GAIN_THRESHOLDS)))
            for min_llr in _EVIDENCE_LEVELS
        }
        for val_mask in sample.folds():
            counts = usage.counts(~val_mask)
            windows, row_indices = _windows(sample.texts.filter(val_mask))
            for min_llr in _EVIDENCE_LEVELS:
                features_by_llr[min_llr][val_mask] = _compression_features(
                    windows,
                    row_indices,
                    val_mask.sum(),
                    *_train_dictionaries(usage.terms, counts, min_llr),
                )
        calibrations = {
            min_llr: Calibration.fit(features, sample, ridge=1.0)
            for min_llr, features in features_by_llr.items()
        }
        best_llr = min(calibrations, key=lambda min_llr: calibrations[min_llr].loss)
        return cls(
            *_train_dictionaries(
                usage.terms, usage.counts(np.ones(len(sample.labels), bool)), best_llr
            ),
            calibrations[best_llr],
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the toxicity of each row's full ``text``, from 0 to 1.

        Null or empty text is scored as having no toxic windows. If the training set was empty, every score is 0.5.
        """
        return docs.withColumn(
            "score", map_chunks(self.score_texts, or_empty("text"), "double")
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(
                _compression_features(
                    *_windows(texts), len(texts), self.ordinary, self.toxic
                )
            )
        )


class _TermUsage:
    """Index of the ``terms`` in each sample text. Per text, a word counts once and a stem once per distinct word."""

    def __init__(self, sample: LabelledSample) -> None:
        terms_per_text = []
        for chunk in iter_chunks([pa.record_batch({"text": sample.texts})], "text"):
            term_hashes, counts = _extract_terms(chunk["text"])
            for words in np.split(term_hashes, np.cumsum(counts)[:-1]):
                terms_per_text.append(
                    words[np.unique(words[:, 0], return_index=True)[1]].ravel()
                )
        terms = np.concatenate([np.zeros(0, np.uint64), *terms_per_text])
        terms.sort()
        self.terms = terms[run_starts(terms)]
        self._used = [
            np.searchsorted(self.terms, text_terms).astype(np.int32)
            for text_terms in terms_per_text
        ]
        self._labels = sample.labels

    def counts(self, row_mask: np.ndarray) -> np.ndarray:
        """Count occurrences by class and term in the texts selected by ``row_mask``."""
        counts = np.zeros((2, len(self.terms)), np.int64)
        for row in np.flatnonzero(row_mask):
            np.add.at(counts[self._labels[row]], self._used[row], 1)
        return counts


def _train_dictionaries(
    terms: np.ndarray, counts: np.ndarray, min_llr: float
) -> list[bytes]:
    """Build the non-toxic and toxic dictionaries. Terms with the highest LLR go last, where matches are cheapest."""
    if not counts.any(axis=1).all():
        return [b"", b""]
    class_totals = counts.sum(axis=1)
    is_repeated = counts.sum(axis=0) > 1
    terms = terms[is_repeated]
    counts = counts[:, is_repeated]
    expected = np.outer(class_totals / class_totals.sum(), counts.sum(axis=0))
    llr = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    rates = counts / class_totals[:, None]
    dictionaries = []
    for class_rates, other_rates in (rates, rates[::-1]):
        candidate_indices = np.flatnonzero(
            (class_rates >= _MIN_ODDS_RATIO * other_rates) & (llr >= min_llr)
        )
        top_indices = candidate_indices[
            np.argsort(llr[candidate_indices], kind="stable")
        ][-MAX_DICTIONARY_TERMS:]
        dictionaries.append(_PADDING + terms[top_indices].tobytes() + _PADDING)
    return dictionaries


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) row for each word, and the word count of each text."""
    words = Words(pc.utf8_lower(texts), WHITE_SPACE_AND_PUNCTUATION)
    return (
        np.column_stack([words.hashes(), mix64(words.hashes(STEM_BYTES))]),
        words.counts,
    )


def _windows(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    windows, row_indices = split_into_windows(*_extract_terms(texts), WINDOW_WORDS)
    return [window + _PADDING for window in windows], row_indices


def _compression_features(
    windows: list[bytes],
    row_indices: np.ndarray,
    text_count: int,
    non_toxic_dict: bytes,
    toxic_dict: bytes,
) -> np.ndarray:
    """Compute per-text features from the count and fraction of windows that reach each compression gain threshold."""
    gains = compressed_sizes(
        windows, non_toxic_dict, **_ZSTD_PARAMS
    ) - compressed_sizes(windows, toxic_dict, **_ZSTD_PARAMS)
    hits = np.column_stack(
        [
            np.bincount(row_indices[gains >= threshold], minlength=text_count)
            for threshold in _GAIN_THRESHOLDS
        ]
    )
    window_counts = np.maximum(np.bincount(row_indices, minlength=text_count), 1)
    return np.column_stack([np.log1p(hits), np.sqrt(hits / window_counts[:, None])])
