"""Tests that operators that shuffle are deterministic on task retry and that executors don't need lakemart installed."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lakemart.llm.line_dedup import drop_repeated_lines
from lakemart.llm.near_dedup import find_near_duplicates
from lakemart.llm.quality_classifier import QualityClassifier
from lakemart.llm.quality_rules import judge_quality
from lakemart.llm.substring_dedup import remove_repeated_passages
from lakemart.llm.training import LabelledSample
from tests.llm.support import make_documents_df, apply_random_edits, generate_text
from tests.support import losing_shuffle_output, collect_sorted_rows, setting


@pytest.mark.parametrize(
    "operator",
    [
        drop_repeated_lines,
        remove_repeated_passages,
        find_near_duplicates,
        judge_quality,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, operator):
    rng = random.Random(1)
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 1))
        for text in [generate_text(rng, 50) for _ in range(100)] * 4
    ]
    docs = make_documents_df(spark, texts).withColumn("lang", F.lit("en"))
    expected = collect_sorted_rows(operator(docs))
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ), losing_shuffle_output(spark, 20):
        assert collect_sorted_rows(operator(docs)) == expected


def test_pickled_model_runs_without_package_installed(tmp_path):
    model = QualityClassifier.fit(
        LabelledSample(
            pa.array(["good text", "@@ ## @@"]), np.array([1, 0]), np.ones(2)
        )
    )
    pickled_task = cloudpickle.dumps(lambda: model.score_texts(pa.array(["some text"])))
    worker_script = "import pickle, sys; sys.modules['lakemart'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
