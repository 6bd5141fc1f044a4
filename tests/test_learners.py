import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from clickodds.learners.network_layers import Adam, Layers
from clickodds.operators.matrices import repartition_by_id
from clickodds.operators.preparation import Predictors

NUMBERS = Predictors(("x", "y"))
CATEGORIES = Predictors(("kind", "noise"), ("kind", "noise"))
MIXED = Predictors(("x", "kind"), ("kind",))
SMALL_BOOSTER = {"rate": 0.2, "depth": 3, "patience": 6, "max_rounds": 14}


def make_radial_dataset(num_rows, seed):
    """Generate nonlinear data with positives near the origin. ``kind`` is the binned radius."""
    rng = np.random.default_rng(seed)
    x, y = rng.normal(size=(2, num_rows))
    radius = np.hypot(x, y)
    label = (rng.random(num_rows) < np.where(radius < 0.75, 0.8, 0.02)).astype(int)
    radius_bin = (4 * radius).astype(int)
    noise = rng.integers(0, 3, num_rows)
    return pd.DataFrame(
        dict(id=range(num_rows), label=label, x=x, y=y, kind=radius_bin, noise=noise)
    )


def scores(spark, model, pdf):
    return (
        model.score(spark.createDataFrame(pdf))
        .orderBy("id")
        .toPandas()["pred"]
        .to_numpy()
    )


def test_partition_count_is_independent_of_default_parallelism(spark, monkeypatch):
    for cores in (1, 400):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        assert (
            repartition_by_id(
                spark.range(90), 90, min_rows_per_task=15
            ).rdd.getNumPartitions()
            == 6
        )


def test_network_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    layers = Layers(levels=(3, 2), width=2, hidden=(4, 3))
    parameters = rng.normal(size=len(layers.initial(rng)))
    codes = np.array([[0, 1], [2, 1], [0, 0]])
    labels = np.array([1, 0, 0])
    weights = np.array([5.0, 1.0, 1.0])

    def loss(params):
        return -weights @ np.log(np.abs(1 - labels - layers.chances(params, codes)))

    deltas = np.eye(len(parameters)) * 1e-6
    expected = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    actual = layers.gradient(parameters, codes, labels, weights, 0.0, rng)
    assert np.count_nonzero(actual[:10]) > 0
    assert actual == pytest.approx(expected, abs=1e-6)


def test_adam_step_size_equals_learning_rate_for_constant_gradient():
    parameters = np.zeros(2, dtype=np.float32)
    optimizer = Adam(2)
    for _ in range(3):
        optimizer.update(parameters, np.array([50.0, -2.0], dtype=np.float32), rate=0.1)
    assert parameters == pytest.approx([-0.3, 0.3], rel=1e-3)
