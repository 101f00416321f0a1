"""Lasting changes of trend: where a series is better described by several straight lines than by one.

A series has one value per month, so each is handled whole, by one call; the
series run in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from kirana.plans.common import sales_from_source
from kirana.plans.trend import category_series

SEASON, SHORTEST = 12, 12


def without_season(y: np.ndarray, month: np.ndarray) -> np.ndarray:
    """``y`` less the median distance of each calendar month from the centred moving average."""
    weights = np.r_[0.5, np.ones(SEASON - 1), 0.5] / SEASON
    trend = np.full(len(y), np.nan)
    trend[SEASON // 2: -(SEASON // 2)] = np.convolve(y, weights, "valid")
    season = np.array([np.nanmedian((y - trend)[month == m]) for m in range(1, 13)])
    return y - (season - season.mean())[month - 1]


def line_errors(y: np.ndarray) -> np.ndarray:
    """``[i, j]``: squared distances of ``y[i:j]`` from its own least-squares line, for stretches long enough."""
    n = len(y)
    errors = np.full((n + 1, n + 1), np.inf)
    for i in range(n - SHORTEST + 1):
        values, steps = y[i:] - y[i], np.arange(n - i, dtype=float)
        size = np.arange(1, n - i + 1)
        sy, st = np.cumsum(values), np.cumsum(steps)
        syy, stt = np.cumsum(values ** 2) - sy ** 2 / size, np.cumsum(steps ** 2) - st ** 2 / size
        sty = np.cumsum(values * steps) - sy * st / size
        with np.errstate(all="ignore"):
            errors[i, i + SHORTEST:] = np.maximum(syy - sty ** 2 / stt, 0)[SHORTEST - 1:]
    return errors


def best_cuts(y: np.ndarray) -> list[int]:
    """Where to cut ``y``, its length included: fewest squared errors for a price of ``3 ln(n)`` per cut."""
    n, spread = len(y), y.var()
    if spread == 0:
        return [n]
    errors = line_errors((y - y.mean()) / np.sqrt(spread))
    least, starts = errors[0], []
    options = [(least[n], [n])]
    for _ in range(n // SHORTEST - 1):
        total = least[:, None] + errors
        starts.append(total.argmin(0))
        least = total.min(0)
        cuts = [n]
        for before in reversed(starts):
            cuts.insert(0, int(before[cuts[0]]))
        options.append((least[n], cuts))
    price = [n * np.log(e / n + 1e-6) + 3 * np.log(n) * k for k, (e, _) in enumerate(options)]
    return options[int(np.argmin(price))][1]


def trend_stretches(series: DataFrame) -> DataFrame:
    """The stretches of steady trend in each category's complete months, and the line through each.

    The season is taken out first. Series of under two years are left out.
    """

    def fit(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("period")
        rows = []
        if len(months) >= 2 * SEASON:
            period = months["period"].to_numpy()
            y = without_season(months["y"].to_numpy(float), pd.to_datetime(months["period"]).dt.month.to_numpy())
            start = 0
            for k, end in enumerate(best_cuts(y), 1):
                slope, level = np.polyfit(np.arange(end - start), y[start:end], 1)
                rows.append((months["category"].iloc[0], k, period[start], period[end - 1], slope, level, level + slope * (end - start - 1)))
                start = end
        return pd.DataFrame(rows, columns=["category", "stretch", "first_month", "last_month", "slope", "start_value", "end_value"])

    return series.where("complete").select("category", "period", "y").groupBy("category").applyInPandas(
        fit, "category string, stretch int, first_month date, last_month date, slope double, start_value double, end_value double")


def trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months in which a category's revenue trend changed for good, and its growth before and after."""
    return trend_stretches(category_series(sales_from_source(spark, source_dir)))
