"""The density of text lengths against the plain kernel formula."""

import numpy as np
import pytest

from reelsift.operators import profile


def test_density_is_the_plain_kernel_sum(spark):
    texts = ["a", "bb cc", "bb cc", "one two three", "x " * 30 + "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "review string")
    got = profile.length_density(df, points=25).collect()
    for measure, lengths in (("words", [len(t.split()) for t in texts if t]), ("chars", [len(t) for t in texts if t])):
        v = np.array(lengths, float)
        grid = np.linspace(v.min(), v.max(), 25)
        h = v.std(ddof=1) * len(v) ** -0.2
        plain = np.exp(-((grid[:, None] - v) ** 2) / (2 * h * h)).sum(1) / (len(v) * h * np.sqrt(2 * np.pi))
        rows = sorted((r.point, r.x, r.density) for r in got if r.measure == measure)
        assert [r[0] for r in rows] == list(range(25))
        assert [r[1] for r in rows] == pytest.approx(grid)
        assert [r[2] for r in rows] == pytest.approx(plain)
