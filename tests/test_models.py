"""Estimated and learned results, against brute force, held-out data and planted facts."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from quotemill import schemas
from quotemill.plans.market.queries import change_quantiles
from quotemill.plans.models import queries, ranges, sectors, splits, suspicion
from quotemill.plans.sql import CHANGES_CTE, CLOSES_CTE
from quotemill.sources.inputs import read_input
from tests.support import assert_same_rows, database, create_df, collect_sorted_rows

DATA_DIR_FIXTURES = ["large_sample_dir", "awkward_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_monthly_changes(data_dir):
    return (
        database(data_dir)
        .sql(f"WITH {CHANGES_CTE} FROM changes ORDER BY symbol, month")
        .df()
    )


def test_quantiles_are_changes_near_the_right_place(spark, data_dir):
    found = {row[0]: row[1:] for row in change_quantiles(spark, data_dir).collect()}
    months = query_monthly_changes(data_dir).groupby("month")["change"]
    assert len(found) == len(months)
    for month, changes in months:
        count, *estimates = found[month.date()]
        assert count == len(changes) and estimates == sorted(estimates)
        for share, estimate in zip((0.05, 0.5, 0.95), estimates):
            places = np.flatnonzero(np.sort(changes) == estimate) + 1
            assert min(abs(places - share * count)) <= 0.01 * count + 1


def test_similar_symbols_against_all_pairs(spark, data_dir):
    first = (
        database(data_dir)
        .sql(f"WITH {CLOSES_CTE} SELECT max(month) - INTERVAL 35 MONTH FROM closes")
        .fetchall()[0][0]
    )
    recent = (
        query_monthly_changes(data_dir)
        .query("month >= @first")
        .pivot(index="month", columns="symbol", values="change")
    )
    recent = recent.dropna(axis=1)
    truth = recent.loc[:, recent.nunique() > 1].corr()
    np.fill_diagonal(truth.values, -np.inf)
    wanted = min(5, len(truth) - 1)

    found = queries.similar_symbols(spark, data_dir).collect()
    assert sorted(row[:2] for row in found) == [
        (name, rank + 1) for name in truth for rank in range(wanted)
    ]
    assert all(
        math.isclose(row.correlation, truth[row.symbol][row.neighbour], abs_tol=1e-6)
        for row in found
    )
    last_place = np.sort(truth.values, axis=0)[-wanted]
    assert (
        np.mean(
            [
                row.correlation >= last_place[truth.index.get_loc(row.symbol)] - 1e-9
                for row in found
            ]
        )
        >= 0.9
    )


def test_risk_clusters_are_settled_and_beat_slices_by_volatility(spark, data_dir):
    changes = query_monthly_changes(data_dir)
    limited = changes["change"].clip(-50, 50).groupby(changes["symbol"])
    expected = limited.agg(["mean", "std", "size"]).query("size >= 24")
    found = (
        queries.risk_clusters(spark, data_dir)
        .toPandas()
        .sort_values(["volatility", "symbol"])
    )
    points = found[["mean_change", "volatility"]]
    np.testing.assert_allclose(
        points, expected.loc[found["symbol"], ["mean", "std"]], atol=1e-9
    )
    assert len(found) == len(expected) and set(found["cluster"]) == set(range(5))

    def spread(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(found["cluster"]).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == found["cluster"]) >= 0.98
    assert spread(found["cluster"]) <= spread(5 * np.arange(len(found)) // len(found))


TESTED_RANGES_SQL = """
WITH ranges AS (
    SELECT symbol, date_trunc('month', date_from)::DATE AS month, ln(high / low) AS actual FROM monthly_bars
    WHERE symbol IS NOT NULL AND date_from IS NOT NULL AND low > 0 AND high >= low
    QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY date_from DESC, high DESC, low DESC) = 1
)
SELECT later.*, earlier.actual FROM ranges later
JOIN ranges earlier ON earlier.symbol = later.symbol AND earlier.month = later.month - INTERVAL 1 MONTH
WHERE later.month > (SELECT max(month) - INTERVAL 12 MONTH FROM ranges)
"""


def test_range_forecast_covers_the_last_year(spark, data_dir):
    found = collect_sorted_rows(queries.range_forecast(spark, data_dir))
    assert_same_rows(
        [row[:4] for row in found], database(data_dir).sql(TESTED_RANGES_SQL).fetchall()
    )
    assert all(0 <= row[4] < math.inf for row in found)


@pytest.mark.parametrize("folder", ["sample_dir", "large_sample_dir"])
def test_range_forecast_beats_repeating_the_last_range(spark, request, folder):
    found = queries.range_forecast(spark, request.getfixturevalue(folder)).toPandas()
    assert (found.forecast - found.actual).abs().mean() <= 0.9 * (
        found.previous - found.actual
    ).abs().mean()


def test_range_forecast_does_not_look_ahead(spark, sample_dir):
    bars = read_input(spark, sample_dir, "monthly_bars")
    altered = bars.withColumn(
        "high", expr("if(date_from >= DATE '2023-09-01', high * 3, high)")
    )
    before, after = (
        collect_sorted_rows(
            ranges.backtest(rows).where("month <= DATE '2023-09-01'"),
            "symbol",
            "month",
            "forecast",
        )
        for rows in (bars, altered)
    )
    assert before
    assert_same_rows(after, before)


def test_the_range_model_leaves_the_plain_average_gradually(spark):
    def weights(rows):
        training = spark.range(rows).selectExpr(
            "id % 3 - 1D AS a", "id % 2 - 0.5D AS b", "id % 3 - 1D AS label"
        )
        return ranges._fit_ridge(training, ["a", "b"])

    none, fewer, more, many = map(weights, (0, 49, 51, 5000))
    assert none == [0.5, 0.5, 0] and many == pytest.approx([1, 0, 0], abs=0.01)
    assert fewer == pytest.approx(more, abs=0.01) and none[0] < fewer[0] < many[0]


ROLES_SQL = f"""
WITH {CHANGES_CTE}, long AS (
    SELECT symbol, sector FROM changes LEFT JOIN symbols USING (symbol) GROUP BY ALL HAVING count(*) >= 36
)
SELECT symbol, 'held_out', sector FROM long WHERE sector IS NOT NULL QUALIFY row_number() OVER (ORDER BY symbol) % 5 = 0
UNION ALL SELECT symbol, 'unlabelled', sector FROM long WHERE sector IS NULL
"""


@pytest.mark.parametrize(
    ("folder", "accuracy"),
    [("sample_dir", 0.6), ("large_sample_dir", 0.8), ("awkward_dir", 0)],
)
def test_sectors_of_the_held_out(spark, request, folder, accuracy):
    data_dir = request.getfixturevalue(folder)
    truth = sorted(database(data_dir).sql(ROLES_SQL).fetchall())
    found = sorted(map(tuple, queries.sector_inference(spark, data_dir).collect()))
    assert [row[:2] for row in found] == [row[:2] for row in truth]
    assert all(row[2] is not None for row in found)
    assert (
        np.mean([guess == known for guess, known in zip(found, truth) if known[2]])
        >= accuracy
    )


def test_held_out_sectors_have_no_influence(spark, sample_dir):
    bars, symbols = (
        read_input(spark, sample_dir, name) for name in ("monthly_bars", "symbols")
    )
    found = collect_sorted_rows(sectors.infer_sectors(bars, symbols))
    held_out = col("symbol").isin([row[0] for row in found if row[1] == "held_out"])
    garbled = symbols.withColumn(
        "sector", F.when(held_out, "garbled").otherwise(col("sector"))
    )
    assert collect_sorted_rows(sectors.infer_sectors(bars, garbled)) == found


def market(symbols=30, months=60):
    """Sound bars without splits, by symbol and month number."""
    rng = np.random.default_rng(4)
    shared, bars = rng.normal(0, 0.04, months), {}
    shared[40] = -0.35
    for symbol in (f"S{number}" for number in range(symbols)):
        close = 100.0
        for month in range(months):
            first = close * math.exp(rng.normal(0, 0.004))
            close = first * math.exp(shared[month] + rng.normal(0, 0.05))
            high = max(first, close) * rng.uniform(1.01, 1.06)
            low = min(first, close) / rng.uniform(1.01, 1.06)
            bars[symbol, month] = [
                first,
                high,
                low,
                close,
                60 * int(rng.lognormal(8, 0.3)),
            ]
    return bars


def create_bars_df(spark, bars):
    rows = [
        (symbol, date(2015 + month // 12, month % 12 + 1, 28), *bar)
        for (symbol, month), bar in bars.items()
    ]
    return create_df(
        spark,
        [*rows, rows[0], (None, None, None, None, None, None, None)],
        schemas.MONTHLY_BARS,
    )


def apply_splits(bars, planted):
    """The bars as they were quoted before the planted splits."""
    quoted = {}
    for (symbol, month), (*prices, volume) in bars.items():
        factor = math.prod(
            ratio
            for (name, when), ratio in planted.items()
            if name == symbol and when > month
        )
        quoted[symbol, month] = [
            *(price * factor for price in prices),
            round(volume / factor),
        ]
    return quoted


def test_sectors_are_found_from_changes_of_any_size(spark):
    rng, bars = np.random.default_rng(6), {}
    swings = rng.choice([-0.9, 0.9], (2, 40))
    for number in range(20):
        for month, close in enumerate(
            np.exp(np.cumsum(swings[number % 2] + rng.normal(0, 0.05, 40))).tolist()
        ):
            bars[f"S{number:02}", month] = [close, close, close, close, 1]
    register = [
        (f"S{number:02}", None, None, "AB"[number % 2], None) for number in range(20)
    ]
    found = sectors.infer_sectors(
        create_bars_df(spark, bars), create_df(spark, register, schemas.SYMBOLS)
    )
    assert collect_sorted_rows(found, "symbol", "predicted_sector") == [
        ("S04", "A"),
        ("S09", "B"),
        ("S14", "A"),
        ("S19", "B"),
    ]


def index_by_symbol_and_month(adjusted):
    return {
        (row.symbol, (row.month.year - 2015) * 12 + row.month.month - 1): row
        for row in adjusted.collect()
    }


@pytest.mark.parametrize("volume_steps", [True, False])
def test_any_simple_ratio_is_a_split_and_other_breaks_are_flagged(spark, volume_steps):
    ratios = [5 / 4, 4 / 3, 5 / 2, 9, 12, 1 / 12, 200, 2 / 3, 37]
    planted = {(f"S{number}", 20): ratio for number, ratio in enumerate(ratios)}
    flat = {
        (f"S{number}", month): [50.0, 50.5, 49.5, 50.0, 60_000]
        for number in range(11)
        for month in range(40)
    }
    quoted = apply_splits(flat, planted)
    if not volume_steps:
        quoted = {key: [*bar[:4], 60_000] for key, bar in quoted.items()}
    quoted["S9", 20][:4] = [price * 10 for price in quoted["S9", 20][:4]]
    for month in range(20):
        quoted["S10", month][:4] = [price * 1.19 for price in quoted["S10", month][:4]]

    found = index_by_symbol_and_month(
        splits.adjust_for_splits(create_bars_df(spark, quoted))
    )
    assert {
        key: row.split_ratio for key, row in found.items() if row.split_ratio != 1
    } == pytest.approx(planted)
    assert [found[key].change for key in planted] == pytest.approx(
        [0] * len(planted), abs=1e-9
    )
    assert {key for key, row in found.items() if row.unexplained_break} == {
        ("S9", 20),
        ("S9", 21),
        ("S10", 20),
    }


def test_precision_and_recall_on_splits_in_a_noisy_market(spark):
    rng = np.random.default_rng(7)
    ratios = [
        5 / 4,
        4 / 3,
        3 / 2,
        2,
        5 / 2,
        3,
        4,
        7,
        9,
        10,
        12,
        20,
        200,
        1 / 2,
        1 / 8,
        1 / 12,
        1 / 50,
    ]
    planted = {
        (f"S{number}", int(rng.integers(1, 60))): ratios[number % len(ratios)]
        for number in range(170)
    }
    found = index_by_symbol_and_month(
        splits.adjust_for_splits(
            create_bars_df(spark, apply_splits(market(symbols=300), planted))
        )
    )
    claimed = {
        key: row.split_ratio for key, row in found.items() if row.split_ratio != 1
    }
    right = sum(
        ratio == pytest.approx(planted.get(key)) for key, ratio in claimed.items()
    )
    assert right >= 0.98 * len(claimed) and right >= 0.98 * len(planted), (
        right,
        len(claimed),
        len(planted),
    )


def test_planted_splits_are_undone_and_bad_prices_are_not_taken_for_splits(spark):
    true = market()
    del true["S4", 29]
    planted = {
        ("S0", 10): 2,
        ("S0", 40): 3,
        ("S1", 20): 0.1,
        ("S2", 5): 1.5,
        ("S3", 31): 4,
        ("S4", 30): 10,
    }
    for key in [("S3", 30), ("S5", 12)]:
        true[key][3] *= 10
    true["S6", 12][3] = 0.0

    found = index_by_symbol_and_month(
        splits.adjust_for_splits(create_bars_df(spark, apply_splits(true, planted)))
    )
    assert {
        key: row.split_ratio for key, row in found.items() if row.split_ratio != 1
    } == pytest.approx(planted)
    restated = {key: list(row[3:8]) for key, row in found.items()}
    assert restated == {key: pytest.approx(bar) for key, bar in true.items()}
    assert found["S0", 10].change == pytest.approx(
        (true["S0", 10][3] / true["S0", 9][3] - 1) * 100
    )
    assert found["S5", 12].change is None and found["S5", 13].change is None


def test_adjusting_the_sample_removes_its_breaks(spark, large_sample_dir):
    adjusted = (
        queries.split_adjusted_history(spark, large_sample_dir)
        .toPandas()
        .sort_values(["symbol", "month"])
    )
    quoted = query_monthly_changes(large_sample_dir)
    assert (adjusted["change"] < -48).sum() < 0.2 * (quoted["change"] < -48).sum()
    assert (adjusted["split_ratio"] != 1).mean() < 0.01


def test_planted_faults_score_above_splits_and_a_market_crash(spark, as_on_a_cluster):
    bars = apply_splits(market(), {("S0", 30): 2})
    bars["S1", 30][3] *= 10
    bars["S2", 30][:4] = [price * 1.7 for price in bars["S2", 30][:4]]
    bars["S3", 30][4] *= 1000
    bars["S4", 59][1] *= 3
    bars["S4", 59][3] *= 3
    scored = (
        suspicion.score(create_bars_df(spark, bars)).orderBy(desc("score")).collect()
    )
    assert len(scored) == len(bars) + 2
    assert {(row.symbol, row.signal) for row in scored[:6]} == {
        (None, "missing_key"),
        ("S1", "bad_range"),
        ("S2", "opening_gap"),
        ("S3", "volume_level"),
        ("S4", "price_move"),
    }
    assert all(0 <= row.score < math.inf for row in scored)
    assert np.median([row.score for row in scored]) < 2.5


@pytest.mark.parametrize(
    "query", [queries.split_adjusted_history, queries.suspect_bar_scores]
)
def test_awkward_bars_give_finite_numbers(spark, awkward_dir, query):
    found = query(spark, awkward_dir).collect()
    assert found and all(
        math.isfinite(value)
        for row in found
        for value in row
        if isinstance(value, float)
    )
