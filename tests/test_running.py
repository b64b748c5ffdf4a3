"""Running totals and exact percentiles against plain versions, with one key holding most rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewire.operators.deployments import interval_number
from tidewire.operators.running import exact_percentiles, totals_before


def test_totals_of_a_busy_key_span_ranges(spark, many_ranges):
    rng = np.random.default_rng(1)
    rows = [("busy", i, int(rng.integers(0, 9))) for i in range(3000)] + [("b", 5, 2), ("b", 3, 4), (None, 1, 7), (None, 2, 1)]
    frame = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], "k string, t int, n long")
    expected, totals = {}, {}
    for key, time, n in sorted(rows, key=lambda r: (str(r[0]), r[1])):
        expected[key, time] = totals.get(key, 0)
        totals[key] = totals.get(key, 0) + n
    got = totals_before(frame, ["k"], "t", ["n"]).collect()
    assert {(r.k, r.t): (r.n_before, r.n_total) for r in got} == {k: (v, totals[k[0]]) for k, v in expected.items()}
    assert len(got) == len(rows)


def test_percentiles_interpolate_like_numpy(spark, many_ranges):
    rng = np.random.default_rng(2)
    values = {"a": rng.lognormal(4, 1, 4000), "b": rng.integers(0, 3, 500).astype(float), "one": np.array([7.0])}
    rows = [(k, float(v)) for k, own in values.items() for v in own] + [("a", None), ("none", None)]
    frame = spark.createDataFrame(rows, "k string, v double")
    asked = {"low": 0.0, "half": 0.5, "p99": 0.99, "top": 1.0}
    got = {r[0]: r[1:] for r in exact_percentiles(frame, "v", asked, ["k"]).collect()}
    assert got.keys() == values.keys()
    for key, own in values.items():
        assert got[key] == pytest.approx(np.quantile(own, list(asked.values())))
    whole = exact_percentiles(frame, "v", asked).first()
    assert tuple(whole) == pytest.approx(np.quantile(np.concatenate(list(values.values())), list(asked.values())))
    assert tuple(exact_percentiles(frame.where("false"), "v", asked).first()) == (None,) * 4


def test_interval_numbers_count_bounds(spark):
    bounds = [10, 20, 20_000_000, 30_000_000]
    frame = spark.createDataFrame([(m,) for m in (0, 10, 15, 20, 30_000_000, 40_000_000, None)], "m long")
    got = [r[0] for r in frame.select(interval_number(F.timestamp_micros("m"), bounds)).collect()]
    assert got == [0, 1, 1, 2, 4, 4, None] and frame.select(interval_number(F.timestamp_micros("m"), [])).first()[0] == 0
