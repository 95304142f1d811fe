"""Test the iterative and resampling analyses against naive NumPy reference implementations."""

import math
from datetime import timedelta
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.comparison import assert_rows_equal, collect_rows
from tests.made_up import FAILURES_SCHEMA, ORDERS_SCHEMA, READINGS_SCHEMA, at, table
from wellwarden.analytics import failures, production, repairs
from wellwarden.functions.columns import named_struct
from wellwarden.operators.hot_keys import IN_ROW_SETTING, iterate_per_key

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
SIZES = (80, 1001, 4000, 50_000)


@pytest.fixture(params=[50_000, 30], ids=["within rows", "distributed"])
def session(request, tuned):
    return tuned({IN_ROW_SETTING: request.param})


def test_fit_requiring_many_iterations_converges(spark):
    def step(state, sums):
        return named_struct(
            steps=state["steps"] + 1, done=state["steps"] + 1 >= sums["needed"]
        )

    values = table(
        spark, "key string, value double", [("quick", 3.0), ("slow", 1002.0)]
    )
    initial_state = named_struct(steps=lit(0), done=lit(False))
    fitted = iterate_per_key(
        values, "key", initial_state, lambda _, value: {"needed": value}, step
    )
    assert_rows_equal(
        fitted.select("key", "state.*"), [("quick", 3, True), ("slow", 1002, True)]
    )


def weibull_by_bisection(gaps):
    log_gaps = np.log(gaps / gaps.max())
    low, high = 1e-3, 1e12
    for _ in range(200):
        shape = math.sqrt(low * high)
        too_large = (
            np.average(log_gaps, weights=np.exp(shape * log_gaps)) - log_gaps.mean()
            > 1 / shape
        )
        low, high = (low, shape) if too_large else (shape, high)
    scale = gaps.max() * np.exp(shape * log_gaps).mean() ** (1 / shape)
    return len(gaps), shape, scale, scale * (-math.log(0.9)) ** (1 / shape)


def test_weibull_fit_matches_maximum_likelihood_estimate(session):
    rng = np.random.default_rng(1)
    fittable = {
        "wear-out": 50 * rng.weibull(4, 200),
        "early failure": 50 * rng.weibull(0.5, 60),
        "": [1, 2, 3, 4, 5],
        "clockwork": [24, 24, 24, 24, 24.0001],
        "alarm burst": [1e-6] * 40 + [5000],
    }
    gap_hours = fittable | {
        "too few": [1, 2, 3, 4],
        "all equal": [6] * 9,
        "failed once": [],
    }
    timestamps = {
        asset: list(accumulate((float(gap) * HOUR for gap in gaps), initial=at("01")))
        for asset, gaps in gap_hours.items()
    }
    failure_log = table(
        session,
        FAILURES_SCHEMA,
        [(asset, ts) for asset, times in timestamps.items() for ts in times],
    )
    gaps = {
        asset: np.array(
            [(end - start) / HOUR for start, end in pairwise(timestamps[asset])]
        )
        for asset in fittable
    }
    assert_rows_equal(
        failures.fit_weibull(failure_log),
        [(asset, *weibull_by_bisection(gaps[asset])) for asset in fittable],
    )


def reference_clipped_baseline(values):
    inliers, passes = np.array(values, dtype=float), 0
    while (
        inliers.min() < inliers.max()
        and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers, passes = inliers[~is_outlier], passes + 1
    return (
        len(values),
        len(inliers),
        passes,
        inliers.mean(),
        inliers.std(),
        inliers.mean() + 3 * inliers.std(),
    )


def brute_force_segments(daily_rates):
    def cost(segment):
        return np.var([rate for _, rate in segment]) * len(segment)

    rates = [rate for _, rate in daily_rates]
    splits = [
        (cost(daily_rates[:split]) + cost(daily_rates[split:]), split)
        for split in range(5, len(daily_rates) - 4)
    ]
    if splits and min(rates) < max(rates) and min(splits)[0] < 0.7 * cost(daily_rates):
        split = min(splits)[1]
        return brute_force_segments(daily_rates[:split]) + brute_force_segments(
            daily_rates[split:]
        )
    return [
        (
            daily_rates[0][0].date(),
            daily_rates[-1][0].date(),
            len(daily_rates),
            np.mean(rates),
        )
    ]


def test_change_points_match_brute_force_binary_segmentation(spark):
    rng = np.random.default_rng(3)
    series = {
        f"P{i}": rng.normal(np.repeat(rng.uniform(40, 60, 4), 11), 3).tolist()
        for i in range(20)
    }
    series |= {
        "constant": [0.1] * 30,
        "short": [1.0] * 4 + [9.0] * 5,
        "tie": [0.0] * 5 + [4.0] + [8.0] * 5,
        "": [7.0],
    }
    daily_rates = {
        asset: [(at("01") + 2 * i * DAY, rate) for i, rate in enumerate(series[asset])]
        for asset in series
    }
    readings = [
        (asset, ts, None, None, None, rate, "RUNNING")
        for asset in daily_rates
        for ts, rate in daily_rates[asset]
    ]
    readings += [("constant", at("02"), None, None, None, 500.0, "DOWN")]
    readings += [("", at("02"), 1.0, 1.0, 1.0, None, "RUNNING")]
    expected = [
        (asset, *segment)
        for asset in daily_rates
        for segment in brute_force_segments(daily_rates[asset])
    ]
    assert len(expected) > 2 * len(series)
    assert_rows_equal(
        production.detect_change_points(table(spark, READINGS_SCHEMA, readings)),
        expected,
    )


def test_confidence_intervals_match_reference_bootstrap_and_are_deterministic(spark):
    rng = np.random.default_rng(4)
    minutes = {"few": [10.0, 20.0, 45.0, 50.0, 300.0], "constant": [30.0] * 6}
    minutes |= {
        f"{count} repairs": rng.lognormal(4, 1, count).round().clip(1).tolist()
        for count in SIZES
    }
    rows = [(code, value) for code, values in minutes.items() for value in values]
    rows += [
        ("few", 0.0),
        ("few", -5.0),
        ("few", None),
        *[("too few", 9.0)] * 4,
        *[(None, 9.0)] * 5,
    ]
    orders = table(
        spark, ORDERS_SCHEMA, [(None, None, None, None, *row) for row in rows]
    )

    intervals = collect_rows(repairs.mttr_confidence(orders))
    assert {row[0] for row in intervals} == set(minutes)
    for code, count, mean, low, high in intervals:
        assert (count, mean) == (
            len(minutes[code]),
            pytest.approx(np.mean(minutes[code])),
        )
        values, frequencies = np.unique(minutes[code], return_counts=True)
        bounds = np.percentile(
            rng.multinomial(count, frequencies / count, 4000) @ values / count,
            [0.5, 6, 94, 99.5],
        )
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3], code
    assert_rows_equal(repairs.mttr_confidence(orders.repartition(3)), intervals)
