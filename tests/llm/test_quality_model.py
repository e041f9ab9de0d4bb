"""Accuracy on held-out labels, interactions, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopper.llm import quality_model as qm
from hopper.llm.jobs import document_quality
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_held_out_accuracy(spark, scale):
    scored = document_quality(spark, data_dir(scale))
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet")
    assert scored.count() == docs.count()
    labels = spark.read.parquet(f"{data_dir(scale)}/labels.parquet").dropna(subset=["quality"]).dropDuplicates(["doc_id"])
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95


def test_pairs_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = qm.fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert np.mean((model.log_odds(x[3000:]) > 0) == y[3000:]) > 0.95


def test_odd_rows(spark):
    rows = [(None, None, 1.0), (1, "", 2.0), (1, "", 2.0), (2, "word " * 60_000, 3.0), (3, "\x00 \n", 4.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, Capitals double")
    features = qm.with_features(df)
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (3, 1)], "doc_id long, quality int")
    x, y = qm.training_rows(features, labels, "quality", 100)
    assert len(x) == 2 and set(y) == {1.0}
    scores = [r.score for r in qm.score(features, qm.fit(x, y)).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    none = qm.fit(*qm.training_rows(features, labels.limit(0), "quality", 100))
    assert qm.score(features.limit(0), none).count() == 0
    assert qm.score(features, none).select(F.max("score")).first()[0] == 0.5
