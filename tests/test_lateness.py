"""Lateness of logs, and exact percentiles against sorted groups."""

import math
import random

import pytest

from rivulet.operators.percentiles import smallest_covering
from rivulet.plans.lateness import stream_lateness_profile
from rivulet.plans.reference import reference_sql
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_percentiles_equal_those_of_sorted_groups(spark, percent):
    rng = random.Random(percent)
    groups = {"one": [7], "zeros": [0] * 50, "ties": [3] * 99 + [4], "small": [rng.randrange(5) for _ in range(101)],
              "wide": [rng.randrange(1 << rng.randrange(1, 45)) for _ in range(500)]}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [("none", None)]
    found = smallest_covering(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", percent, "p").collect()
    assert {r.k: r.p for r in found} == {k: sorted(v)[math.ceil(len(v) * percent / 100) - 1] for k, v in groups.items()}


@pytest.mark.parametrize("data", ["small", "odd"])
def test_lateness_profile(spark, duck, request, data):
    base = request.getfixturevalue(data)
    assert_matches_sql(stream_lateness_profile(spark, base), duck(base), reference_sql("stream_lateness_profile"))
