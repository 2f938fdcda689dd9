"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

Texts are compressed in short windows, because in a long window the text's own history would displace the dictionary.
Features come from two views: the raw text and its character classes, where all letters of the same case map to one
symbol. The character-class view transfers learned layout and symbol patterns to languages with few negative examples.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from lakemart.llm.batches import map_chunks, from_binary_array
from lakemart.llm.compression import compressed_sizes, split_into_windows
from lakemart.llm.tables import or_empty
from lakemart.llm.training import Calibration, LabelledSample

# Minimum score to keep a document. Set below 0.5 because dropping good text is worse than keeping bad text.
QUALITY_THRESHOLD = 0.3

WINDOW_BYTES = 512
DICTIONARY_BYTES = 64 << 10

_MIN_TRAINING_BYTES = 16 * WINDOW_BYTES
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
_TEXT_VIEWS = (None, _CHAR_CLASS_TABLE)

# One (bad text, good text) pair of compression dictionaries per view.
Dictionaries = list[tuple[bytes, bytes]]


@dataclass(frozen=True)
class QualityClassifier:
    dictionaries: Dictionaries
    calibration: Calibration

    @classmethod
    def fit(cls, sample: LabelledSample) -> QualityClassifier:
        """Train on texts labelled 1 (good) or 0 (bad)."""
        features = np.zeros((len(sample.labels), 2 * len(_TEXT_VIEWS)))
        for holdout_mask in sample.folds():
            dictionaries = _train_dictionaries(
                sample.texts.filter(~holdout_mask), sample.labels[~holdout_mask]
            )
            features[holdout_mask] = _compression_features(
                sample.texts.filter(holdout_mask), dictionaries
            )
        return cls(
            _train_dictionaries(sample.texts, sample.labels),
            Calibration.fit(features, sample, ridge=0.1),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` between 0 and 1, computed over each row's full ``text``.

        Null and empty texts score 0. If the training set was empty, all other texts score 0.5.
        """
        return docs.withColumn(
            "score", map_chunks(self.score_texts, or_empty("text"), "double")
        )

    def score_texts(self, texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""),
            0.0,
            self.calibration(_compression_features(texts, self.dictionaries)),
        )


def _train_dictionaries(texts: pa.Array, labels: np.ndarray) -> Dictionaries:
    bad_windows, good_windows = (
        split_into_windows(
            *from_binary_array(texts.filter(labels == label), np.uint8), WINDOW_BYTES
        )[0]
        for label in (0, 1)
    )
    return [
        (
            _train_dictionary(_apply_view(view, bad_windows)),
            _train_dictionary(_apply_view(view, good_windows)),
        )
        for view in _TEXT_VIEWS
    ]


def _train_dictionary(windows: list[bytes]) -> bytes:
    """Train a zstd dictionary on the windows, falling back to their raw content if there is too little data."""
    if sum(map(len, windows)) < _MIN_TRAINING_BYTES:
        return b"".join(windows)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, windows, k=200, d=8, split_point=1.0
    ).as_bytes()


def _compression_features(texts: pa.Array, dictionaries: Dictionaries) -> np.ndarray:
    """Compute two features per view: the normalized difference in compressed size and the lower log compression ratio.

    The ratio separates the two causes of a small difference: text that matches neither dictionary, and repetitive text.
    """
    data, sizes = from_binary_array(texts, np.uint8)
    windows, row_indices = split_into_windows(data, sizes, WINDOW_BYTES)
    features = []
    for view, pair in zip(_TEXT_VIEWS, dictionaries):
        view_windows = _apply_view(view, windows)
        bad_sizes, good_sizes = (
            np.bincount(
                row_indices, compressed_sizes(view_windows, dictionary), len(sizes)
            )
            for dictionary in pair
        )
        features += [
            (bad_sizes - good_sizes) / (sizes + 1),
            np.log((sizes + 1) / (np.maximum(bad_sizes, good_sizes) + 1)),
        ]
    return np.column_stack(features)


def _apply_view(view: bytes | None, windows: list[bytes]) -> list[bytes]:
    return [window.translate(view) for window in windows]
