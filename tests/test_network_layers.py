"""Tests for network gradients and predictions when most hidden units are inactive."""

import numpy as np
import pytest

from clickodds.learners.network_layers import Layers

LAYERS = Layers(levels=(5, 3), width=4, hidden=(24, 18))
CODES = np.column_stack([np.arange(40) % 5, np.arange(40) % 3])


@pytest.fixture
def parameters():
    """Return parameters where every third hidden unit is always active and the rest never are."""
    values = LAYERS.initial(np.random.default_rng(1)).astype(float)
    for _, bias in LAYERS._views(values)[1][:-1]:
        bias[:] = np.where(np.arange(len(bias)) % 3, -50, 0.5 if len(bias) == 24 else 2)
    return values


def test_inactive_units_are_pruned_without_changing_gradient(parameters, monkeypatch):
    def compute_gradient():
        labels = np.arange(40) % 2
        rng = np.random.default_rng(2)
        return LAYERS.gradient(parameters, CODES, labels, 1.0 + labels, 0.2, rng)

    inputs, _ = LAYERS._forward(parameters, CODES, 0.2, np.random.default_rng(2))
    assert [matrix.shape for _, _, matrix in inputs] == [(8, 24), (8, 18), (6, 1)]
    pruned_gradient = compute_gradient()
    monkeypatch.setattr("clickodds.learners.network_layers.MIN_SILENT_SHARE", 2)
    assert pruned_gradient.any() and pruned_gradient == pytest.approx(
        compute_gradient(), abs=1e-12
    )


def test_batch_scoring_matches_standard_probabilities(parameters):
    expected = LAYERS.chances(parameters, CODES)
    assert LAYERS.batch_chances(parameters, CODES) == pytest.approx(expected, abs=1e-12)
