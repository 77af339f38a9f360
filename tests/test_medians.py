"""Exact medians by narrowing ranges, against sorting each group."""

import random
from collections import defaultdict
from statistics import median

import pytest

from imobi.operators.medians import medians_and_deviations


@pytest.mark.parametrize("few", [1, 50])
def test_medians_of_uneven_groups(spark, few):
    """Made-up values: one group holds most rows, with outliers, repeats and neighbouring floats."""
    draw = random.Random(6)
    rows = [("big", draw.choice([draw.random() * 1e6, 500000.0, 1e12, -3.0, 1.0000000000000002, 1.0])) for _ in range(3000)]
    rows += [(draw.choice([None, "a", "b"]), round(draw.random(), 1)) for _ in range(301)]
    rows += [("one", 7.0), ("two", 1.0), ("two", 2.0), ("none", None), ("a", None)]
    groups = defaultdict(list)
    for group, value in rows:
        if value is not None:
            groups[group].append(value)
    want = {g: (median(v), median(abs(x - median(v)) for x in v)) for g, v in groups.items()}
    table = spark.createDataFrame(rows, "name string, value double")
    assert {r.name: (r.median, r.deviation) for r in medians_and_deviations(table, "name", "value", few).collect()} == want
    assert medians_and_deviations(table.limit(0), "name", "value").count() == 0
