"""Each save creates a new model version, so a failed run leaves the previous version in use."""

from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Binarizer


def make_binarizer_model(threshold: float) -> PipelineModel:
    return PipelineModel(
        [Binarizer(threshold=threshold, inputCol="fare", outputCol="is_dear")]
    )


def test_failed_save_preserves_previous_model(warehouse, monkeypatch):
    def get_stored_threshold():
        return warehouse.stored_model("model").stages[0].getThreshold()

    def fail_after_partial_write(path):
        Path(path.removeprefix("file:"), "metadata").mkdir(parents=True)
        raise OSError("the disk is full")

    assert warehouse.stored_model("model") is None
    warehouse.store_model("model", make_binarizer_model(1.0))

    failing_model = make_binarizer_model(2.0)
    monkeypatch.setattr(failing_model, "save", fail_after_partial_write)
    with pytest.raises(OSError, match="the disk is full"):
        warehouse.store_model("model", failing_model)
    assert get_stored_threshold() == 1.0

    warehouse.store_model("model", make_binarizer_model(3.0))
    assert get_stored_threshold() == 3.0
