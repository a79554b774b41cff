"""Held-out accuracy of the boosted-tree models on the largest table set.

A model that cannot beat always guessing the most common human verdict is
no use as a scorer; every item's model must reach the no-information rate
of its held-out rows, less a small margin for sampling noise.
"""

import pytest

from sketchgrade.plans import study

from .conftest import data_root

MARGIN = 0.02


@pytest.fixture(scope="module")
def large() -> str:
    return f"{data_root()}/sf0.1"


@pytest.mark.parametrize("job", [study.molecule_scoring_study, study.impact_scoring_study,
                                 study.system_scoring_study])
def test_models_reach_the_no_information_rate(spark, large, job):
    rows = [r for r in job(spark, large).collect() if r["scorer"] == "model"]
    assert rows
    for r in rows:
        assert r["n_test"] > 100
        assert r["accuracy"] >= r["no_information_rate"] - MARGIN, r
