"""Feature profiles against brute-force counts and exact ranks."""

import math
from collections import Counter
from itertools import combinations

import pytest

from sketchgrade.operators import geometry as G
from sketchgrade.plans import profiles, system

BINS = 10


def _bin_function(values):
    present = [float(v) for v in values if v is not None and not math.isnan(v)]
    lo = min(present) if present else 0.0
    hi = max(present) if present else 0.0
    width = (hi - lo) / BINS if present and hi > lo else 1.0

    def bin_of(v):
        if v is None or math.isnan(v):
            return None
        return min(math.floor((float(v) - lo) / width), BINS - 1)
    return bin_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_pair_profile_matches_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = Counter({(r.feature_x, r.bin_x, r.feature_y, r.bin_y, r.deflection): r.n
                   for r in profiles.feature_pair_profile(spark, data, bins=BINS).collect()})
    rows = system.labelled_features(spark, data).where("deflection is not null").collect()
    feats = G.SUMMARY_FEATURES + G.STRUCTURAL_FEATURES
    binner = {f: _bin_function([r[f] for r in rows]) for f in feats}
    pairs = list(combinations(G.SUMMARY_FEATURES, 2)) + list(combinations(G.STRUCTURAL_FEATURES, 2))
    want = Counter()
    for r in rows:
        bins = {f: binner[f](r[f]) for f in feats}
        for a, b in pairs:
            want[(a, bins[a], b, bins[b], r["deflection"])] += 1
    assert rows and got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_extent_quantiles_sit_at_their_rank(spark, request, folder):
    data = request.getfixturevalue(folder)
    stats = G.extent_stats(system.latest_points(spark, data)).collect()
    got = profiles.approx_extent_quantiles(spark, data).collect()
    assert {(r.feature, r.q) for r in got} == {(f, q) for f in profiles.EXTENT_FEATURES
                                               for q in profiles.QUANTILES}
    for r in got:
        values = [float(s[r.feature]) for s in stats if s[r.feature] is not None]
        n = len(values)
        # Means may differ in the last bits between runs (summation order).
        value = min(values, key=lambda v: abs(v - r.value))
        assert value == pytest.approx(r.value, rel=1e-9)
        below = sum(v < value for v in values)
        at_most = sum(v <= value for v in values)
        assert below - 1 <= r.q * n <= at_most + 1
