"""Check prediction intervals and nearest-neighbour search against brute-force references."""

import numpy as np
import pytest
from pytest import approx

from tests import brute_force
from tickloom.models.ensemble import BLEND_WEIGHTS
from tickloom.models.intervals import with_intervals
from tickloom.operators.neighbours import build_time_profiles, find_nearest_profiles
from tickloom.plans import context_sql, precedents
from tickloom.schema import BUCKET_SCHEMA, DOUBLE, LABEL_SCHEMA, LONG, build_schema
from tickloom.sources.storage import local_table


def interval(ratios: list[tuple], stock_id: int, forecast: float) -> tuple:
    stock_ratios = sorted(
        ratio for ratio_stock_id, ratio in ratios if ratio_stock_id == stock_id
    )
    calibration = (
        stock_ratios
        if len(stock_ratios) >= 19
        else sorted(ratio for _, ratio in ratios)
    )
    k = (len(calibration) + 1) // 20
    bounds = (
        (forecast * calibration[k - 1], forecast * calibration[-k])
        if k
        else (None, None)
    )
    return (forecast, len(stock_ratios) >= 19, len(calibration), *bounds)


@pytest.mark.parametrize("sizes", [[900, 18, 19, 39, 1], [9, 9], []])
def test_bounds_are_exact_order_statistics(spark, sizes):
    rng = np.random.default_rng(4)
    stock_ids = np.repeat(range(len(sizes)), sizes).tolist()
    ratios = [
        (stock_id, round(rng.lognormal(), 1 + stock_id % 2)) for stock_id in stock_ids
    ]
    forecasts_df = local_table(
        spark, [(stock_id, 0, 0.5) for stock_id in range(6)], LABEL_SCHEMA
    )
    history_df = local_table(spark, ratios, build_schema(stock_id=LONG, ratio=DOUBLE))
    expected = [
        (stock_id, 0, *interval(ratios, stock_id, 0.5)) for stock_id in range(6)
    ]
    assert sorted(with_intervals(forecasts_df, history_df).collect()) == expected


def test_intervals_are_calibrated_on_blended_forecasts(spark, odd_dir):
    def blend(split: str) -> dict[tuple, float]:
        return {
            key: sum(
                weight * np.mean(forecasts[name])
                for name, weight in BLEND_WEIGHTS.items()
            )
            for key, forecasts in brute_force.fold_forecasts(odd_dir, split).items()
        }

    preds = blend("train")
    labels = brute_force.read_indexed_rows(context_sql.USABLE_LABELS, odd_dir)
    ratios = [
        (key[0], row["target"] / preds[key])
        for key, row in labels.items()
        if preds[key] > 0
    ]
    actual = {
        row[:2]: row[3:]
        for row in precedents.forecast_intervals(spark, odd_dir).collect()
    }
    assert len(ratios) >= 19
    assert actual == {
        key: approx(interval(ratios, key[0], x)) for key, x in blend("test").items()
    }


@pytest.mark.parametrize("block_moments", [4096, 16])
def test_nearest_profiles_handle_missing_stocks_ties_and_float_cancellation(
    spark, block_moments
):
    rng = np.random.default_rng(6)

    def make_profiles(count: int) -> dict[int, dict]:
        return {
            time_id: {
                int(stock): 5 + 1e-9 * rng.integers(3)
                for stock in rng.integers(0, 9, 3)
            }
            for time_id in rng.permutation(count).tolist()
        }

    def to_df(profiles: dict[int, dict]):
        rows = [
            (stock, t, rv)
            for t, profile in profiles.items()
            for stock, rv in profile.items()
        ]
        return build_time_profiles(
            local_table(spark, rows, build_schema(BUCKET_SCHEMA, rv=DOUBLE)), "rv"
        )

    def find_nearest(query: dict) -> list[int]:
        diffs = {
            t: [query[s] - p[s] for s in query.keys() & p.keys()]
            for t, p in history.items()
        }
        distances = [
            (round(np.mean(np.square(x)) ** 0.5, 12), t) for t, x in diffs.items() if x
        ]
        return [time_id for _, time_id in sorted(distances)[:5]]

    queries = make_profiles(30) | {70: {70: 1.0}}
    history = make_profiles(60) | {99: {70: 2.0}}
    df = find_nearest_profiles(
        to_df(queries | {80: {80: 1.0}}), to_df(history), 5, block_moments
    )
    assert dict(df.collect()) == {
        t: find_nearest(query) for t, query in queries.items()
    }
