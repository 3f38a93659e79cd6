"""Running counts and quantiles over ranges of values, against NumPy on the whole groups."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from castlens.operators.ranking import exact_quantiles, running_counts

PROBS = [i / 10 for i in range(11)] + [0.333, 0.999]


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(4)
    return {
        "many": [rng.gauss(0, 1e3) for _ in range(5000)], "few": [float(rng.randint(0, 3)) for _ in range(4001)],
        "hot": [7.0] * 3000 + [rng.random() for _ in range(11)], "one": [3.5], "two": [1.0, 2.0], "far": [-1e300, 0.0, 1e300, float("inf")],
    }


@pytest.fixture(scope="module")
def counts(spark, groups):
    rows = [(group, value, n) for group, values in groups.items() for value, n in Counter(values).items()]
    return spark.createDataFrame(rows, "g string, v double, n long").repartition(5)


@pytest.mark.parametrize("ranges", [2, 9, 128])
def test_running_counts(counts, groups, ranges):
    found = {(r.g, r.v): (r.upto, r.total) for r in running_counts(counts, ["g"], "v", ranges=ranges).collect()}
    assert len(found) == counts.count()
    for group, values in groups.items():
        values = np.sort(values)
        assert all(found[group, v] == (np.searchsorted(values, v, "right"), len(values)) for v in set(values.tolist()))


@pytest.mark.parametrize("ranges", [2, 128])
def test_quantiles(counts, groups, ranges):
    found = {r.g: r.quantiles for r in exact_quantiles(counts, ["g"], "v", PROBS, ranges=ranges).collect()}
    assert set(found) == set(groups)
    for group in set(groups) - {"far"}:
        assert np.allclose(found[group], np.quantile(groups[group], PROBS), rtol=1e-12, atol=0)
        assert found[group][0] == min(groups[group]) and found[group][10] == max(groups[group])
    assert found["far"][0] == -1e300 and found["far"][10] == float("inf")


def test_without_groups_and_without_rows(counts):
    whole = counts.where("g = 'few'").drop("g")
    assert exact_quantiles(whole, [], "v", [0.0, 1.0]).first().quantiles == [0.0, 3.0]
    assert running_counts(whole, [], "v").where("upto = total").first().v == 3.0
    assert running_counts(counts.where("n < 0"), ["g"], "v").count() == exact_quantiles(counts.where("n < 0"), ["g"], "v", [0.5]).count() == 0
