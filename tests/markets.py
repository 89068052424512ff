"""Small synthetic market datasets for tests: quotes, trades, labels and injected data errors."""

import shutil
from datetime import UTC, datetime, timedelta
from itertools import product
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.sources.inputs import TABLE_SCHEMAS

Market = dict[str, list[tuple]]


def to_arrow(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write(data_dir: Path, market: Market, models_from: str | None = None) -> str:
    """Write a market dataset to an input directory, one Parquet file per table."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in market.items():
        pq.write_table(to_arrow(name, rows), data_dir / f"{name}.parquet")
    for file in Path(models_from).glob("saved_*.parquet") if models_from else ():
        shutil.copyfile(file, data_dir / file.name)
    return str(data_dir)


def make_quote(stock_id: int, time_id: int, second: int, mid: float = 1.0) -> tuple:
    """Build an order book snapshot whose weighted average price is `mid` at both levels."""
    return (
        stock_id,
        time_id,
        second,
        mid - 0.01,
        mid + 0.01,
        mid - 0.02,
        mid + 0.02,
        5,
        5,
        5,
        5,
    )


def _random_walk(
    rng: np.random.Generator, seconds: list[int], volatility: float
) -> list[tuple]:
    log_returns = rng.normal(0, volatility / max(len(seconds), 1) ** 0.5, len(seconds))
    return list(zip(sorted(seconds), np.exp(log_returns.cumsum()).tolist()))


def _random_quotes(
    rng: np.random.Generator, bucket: tuple, seconds: list[int], volatility: float
) -> list:
    rows = []
    for second, mid in _random_walk(rng, seconds, volatility):
        half_spread, bid_gap, ask_gap = rng.uniform(1e-5, 1e-4, 3).tolist()
        prices = (
            mid - half_spread,
            mid + half_spread,
            mid - half_spread - bid_gap,
            mid + half_spread + ask_gap,
        )
        rows.append((*bucket, second, *prices, *rng.integers(1, 500, 4).tolist()))
    return rows


def _random_trades(
    rng: np.random.Generator, bucket: tuple, seconds: list[int], volatility: float
) -> list:
    return [
        (*bucket, second, price, int(rng.integers(1, 900)), int(rng.integers(1, 9)))
        for second, price in _random_walk(rng, seconds, volatility)
    ]


def _sample_seconds(
    rng: np.random.Generator, count: int, start: int = 0, end: int = 600
) -> list[int]:
    return rng.choice(np.arange(start, end), count, replace=False).tolist()


def _edge_case_seconds(rng: np.random.Generator) -> list[int]:
    cases = [
        [],
        _sample_seconds(rng, 1),
        _sample_seconds(rng, 5, end=300),
        _sample_seconds(rng, 5, start=300),
        _sample_seconds(rng, 4, start=300),
        [-1, 600],
        [-3, 0, 299, 300, 599, 604],
        _sample_seconds(rng, 12),
        _sample_seconds(rng, 20),
    ]
    return cases[rng.integers(len(cases))]


def _corrupt_rows(rng: np.random.Generator, rows: list[tuple]) -> list[tuple]:
    """Return the rows with one non-key value corrupted in about one row in six."""
    bad_values = {
        float: [None, nan, inf, -inf, 0.0, -1.0, 1.5],
        int: [None, 0, -7, 2**40],
    }
    result = []
    for row in map(list, rows):
        if rng.random() < 0.17:
            col_idx = rng.integers(3, len(row))
            options = bad_values[type(row[col_idx])]
            row[col_idx] = options[rng.integers(len(options))]
        result.append(tuple(row))
    return result


def _duplicate_and_shuffle(rng: np.random.Generator, rows: list[tuple]) -> list[tuple]:
    """Return the rows in random order, with some duplicated."""
    with_duplicates = [row for row in rows for _ in range(rng.choice([1, 1, 1, 2, 4]))]
    return [with_duplicates[i] for i in rng.permutation(len(with_duplicates))]


def make_edge_case_market(seed: int = 7) -> Market:
    """Generate dirty data for seven stocks: one unlisted, one without ticks, one unknown, one test-only."""
    rng = np.random.default_rng(seed)
    stocks_with_ticks = {
        "train": [-4, 1, 2, 10, 55, 2**35],
        "test": [-4, 1, 2, 10, 55, 77],
    }
    time_ids = {
        "train": [-9, 0, 3, 4, 70, 71, 500, 2**53, 2**53 + 1],
        "test": [3, 8, 9, 600, 601],
    }
    market, spine_keys = {}, {}
    for split, stock_ids in stocks_with_ticks.items():
        buckets = list(product(stock_ids, time_ids[split]))
        for feed, make_ticks in (("book", _random_quotes), ("trade", _random_trades)):
            rows = [
                row
                for key in buckets
                for row in make_ticks(rng, key, _edge_case_seconds(rng), 0.004)
            ]
            market[f"{feed}_{split}"] = _duplicate_and_shuffle(
                rng, _corrupt_rows(rng, rows)
            )
        spine_stocks = [stock_id for stock_id in stock_ids if stock_id != 55] + [31]
        spine_keys[split] = [
            key for key in product(spine_stocks, time_ids[split]) if rng.random() < 0.9
        ]
    market["book_train"].append((1, 900, 10, 1.0, 1.1, 0.9, 1.2, 0, 0, 0, 0))

    targets = [None, nan, inf, 0.0, -0.001] + rng.uniform(0.001, 0.01, 99).tolist()
    shuffled_keys = [
        spine_keys["train"][i] for i in rng.permutation(len(spine_keys["train"]))
    ]
    labels = [
        (*key, 0.002 if key[0] == 31 else target)
        for key, target in zip(shuffled_keys, targets)
    ]
    market["train_targets"] = _duplicate_and_shuffle(rng, labels)
    row_ids = [
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "",
        "back\\slash",
        "NULL",
        "#1",
        "é",
    ]
    row_ids += [
        f"{stock_id}-{time_id}"
        for stock_id, time_id in spine_keys["test"][len(row_ids) :]
    ]
    market["test_requests"] = _duplicate_and_shuffle(
        rng, [(*k, row_id) for k, row_id in zip(spine_keys["test"], row_ids)]
    )

    update_keys = [row[:3] for row in market["book_train"][:25] for _ in range(2)]
    insert_keys = [
        (s, t, x)
        for s, t in product((1, 2, 88), (1, 70, 499))
        for x in _edge_case_seconds(rng)
    ]
    late_quotes = [
        _random_quotes(rng, key[:2], [key[2]], 0.004)[0]
        for key in update_keys + insert_keys
    ]
    start = datetime(2024, 1, 1, tzinfo=UTC)
    deliveries = [
        (*row, delivery_id, start + timedelta(minutes=int(rng.integers(3))))
        for row, delivery_id in zip(
            _corrupt_rows(rng, late_quotes), rng.permutation(len(late_quotes)).tolist()
        )
    ]
    market["book_late"] = _duplicate_and_shuffle(rng, deliveries)
    market["stock_dictionary"] = [
        (-4, 111),
        (1, 0),
        (2, 40),
        (31, 7),
        (55, 3),
        (999, 5),
    ]
    market["stock_clusters"] = [(-4, 0), (1, 0), (2, 4), (10, None), (31, 9), (999, 1)]
    return market


def make_signal_market(seed: int = 11) -> Market:
    """Generate twelve stocks labeled with the volatility used to simulate their ticks, plus slight noise."""
    rng = np.random.default_rng(seed)
    stock_factors = {3 * i: rng.lognormal(0, 0.3) for i in range(12)}
    market = {name: [] for name in ("train_targets", "test_requests")}
    for split, time_ids in (
        ("train", range(0, 600, 10)),
        ("test", range(1000, 1100, 10)),
    ):
        book = market[f"book_{split}"] = []
        trades = market[f"trade_{split}"] = []
        for time_id in time_ids:
            market_factor = rng.lognormal(0, 0.5)
            for stock_id, stock_factor in stock_factors.items():
                volatility = 0.003 * market_factor * stock_factor
                book += _random_quotes(
                    rng, (stock_id, time_id), _sample_seconds(rng, 40), volatility
                )
                trades += _random_trades(
                    rng,
                    (stock_id, time_id),
                    _sample_seconds(rng, rng.integers(6)),
                    volatility,
                )
                if split == "train":
                    target = volatility * rng.lognormal(0, 0.1)
                    market["train_targets"].append((stock_id, time_id, target))
                else:
                    market["test_requests"].append(
                        (stock_id, time_id, f"{stock_id}-{time_id}")
                    )
    market["train_targets"] += [(0, 5, None), (3, 5, 0.0), (6, 5, nan), (9, 5, 0.003)]
    market["train_targets"] += market["train_targets"][:9]
    market["test_requests"] += [(500, 1000, "no ticks, unknown stock")]
    market["stock_dictionary"] = [
        (stock_id, i) for i, stock_id in enumerate(list(stock_factors)[:-1])
    ]
    return market
