"""Stored-model scoring with fixed small models, both scoring paths, and save/load."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewire.operators import trees as trees_mod
from tidewire.operators.network import ClickNetwork
from tidewire.operators.ranking import blend_scores
from tidewire.operators.trees import TreeEnsemble

# Two stumps: avg_hour <= 12 ? 0.2 : -0.1, and impressions <= 1.5 ? -0.05 : 0.3.
FIXED_TREES = pd.DataFrame(
    [
        (0, 0, "avg_hour", 12.0, 1, 2, None), (0, 1, None, None, None, None, 0.2), (0, 2, None, None, None, None, -0.1),
        (1, 0, "impressions", 1.5, 1, 2, None), (1, 1, None, None, None, None, -0.05), (1, 2, None, None, None, None, 0.3),
    ],
    columns=["tree", "node", "feature", "threshold", "left", "right", "value"],
)

ROWS = [(1.0, 9.5), (2.0, 12.0), (1.0, 12.01), (5.0, 23.0), (1.5, 0.0)]


def _want_trees(imp, hour):
    return (0.2 if hour <= 12 else -0.1) + (-0.05 if imp <= 1.5 else 0.3)


def _want_net(imp, hour):
    h1 = max(0.0, 0.5 * imp - 0.1 * hour + 0.2)
    h2 = max(0.0, -0.3 * imp + 0.05 * hour)
    return 1 / (1 + np.exp(-(0.8 * h1 - 0.6 * h2 - 0.1)))


FIXED_NET = ClickNetwork(
    [np.array([[0.5, -0.1], [-0.3, 0.05]]), np.array([[0.8, -0.6]])], [np.array([0.2, 0.0]), np.array([-0.1])], "fixed"
)


@pytest.mark.parametrize("limit", [10_000, 0])
def test_tree_scores_on_both_paths(spark, monkeypatch, limit):
    monkeypatch.setattr(trees_mod, "MAX_EXPRESSION_NODES", limit)
    model = TreeEnsemble(FIXED_TREES, "fixed")
    df = spark.createDataFrame(ROWS, "impressions double, avg_hour double")
    got = [r.ranker_score for r in model.transform(df).collect()]
    assert got == pytest.approx([_want_trees(*r) for r in ROWS])


def test_network_scores_and_blend(spark):
    df = spark.createDataFrame(ROWS, "impressions double, avg_hour double")
    got = FIXED_NET.transform(df).collect()
    assert [r.click_prob for r in got] == pytest.approx([_want_net(*r) for r in ROWS])
    blended = blend_scores(spark.createDataFrame([(-0.4, 0.2)], "ranker_score double, click_prob double")).first()
    assert blended.score == pytest.approx(-0.1)


def test_equal_inputs_score_identically_across_batches():
    rng = np.random.default_rng(1)
    w = [rng.normal(size=(256, 2)), rng.normal(size=(128, 256)), rng.normal(size=(64, 128)), rng.normal(size=(1, 64))]
    b = [rng.normal(size=256), rng.normal(size=128), rng.normal(size=64), rng.normal(size=1)]
    x = np.tile([[3.0, 17.25]], (1000, 1))
    p_all = ClickNetwork.forward(w, b, x)
    p_one = ClickNetwork.forward(w, b, x[:1])
    assert len(set(p_all.tolist())) == 1 and p_all[0] == p_one[0]


def test_models_round_trip(spark, scratch):
    ranker = TreeEnsemble(FIXED_TREES, "fixed")
    ranker.save(spark, os.path.join(scratch, "r"))
    FIXED_NET.save(spark, os.path.join(scratch, "c"))
    r2 = TreeEnsemble.load(spark, os.path.join(scratch, "r"))
    c2 = ClickNetwork.load(spark, os.path.join(scratch, "c"))
    df = spark.createDataFrame(ROWS, "impressions double, avg_hour double")
    a = c2.transform(r2.transform(df)).collect()
    b = FIXED_NET.transform(ranker.transform(df)).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_unreadable_model_path_raises(spark, scratch):
    with pytest.raises(Exception):
        TreeEnsemble.load(spark, os.path.join(scratch, "missing"))
    with pytest.raises(ValueError):
        TreeEnsemble.from_table(spark.createDataFrame([], "version string, tree int, node int, feature string, "
                                                      "threshold double, left int, right int, value double"), "v")


def test_stored_models_score_every_feature_row(spark):
    from tidewire.plans import models
    from tests.conftest import sf_dir

    base = sf_dir("sf0.001")
    scored = models.score_features(spark, base)
    feats = models.features(spark, base)
    assert scored.count() == feats.count()
    assert scored.where(F.col("click_prob").isNull() | F.col("ranker_score").isNull()).count() == 0
