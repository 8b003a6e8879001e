"""The share of good text, estimated without any negative label."""

import numpy as np
import pytest

from marketlake.llm.quality_model import N_MEASURES, estimate_prior


@pytest.mark.parametrize("share", [0.1, 0.5, 0.9])
def test_prior_of_a_known_mixture(share):
    draw = np.random.default_rng(2)

    def rows(n, good):
        found = draw.normal(0, 0.1, (n, N_MEASURES))
        found[:, 0] += np.where(good, 0.4, 0)
        return found

    mixed = rows(6000, draw.random(6000) < share)
    assert estimate_prior(rows(3000, True), mixed) == pytest.approx(share, abs=0.06)


def test_prior_of_nothing():
    assert estimate_prior(np.zeros((0, N_MEASURES)), np.zeros((9, N_MEASURES))) == 0.5
