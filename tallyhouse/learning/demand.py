"""Top-down forecast of weekly demand per item.

Most items have demand too sparse to estimate from a few weeks, while total volume changes too fast for a
long-term average. Each item's share of demand is therefore exponentially smoothed over its full history, and
total volume is estimated from recent weeks. Weeks without sales have no rows and are implicitly zero.
"""

from __future__ import annotations

from datetime import date
from itertools import product
from math import isclose

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize

# Parameter grid for the backtest. Ties go to the first candidate.
SMOOTHING_RATES = (0.1, 0.02, 0.05, 0.2)
VOLUME_FACTORS = (1.0, 0.9, 0.8)

_SUNDAY = 7


def forecast_demand(
    headers: DataFrame, lines: DataFrame, cutoff: date, weeks: int = 8
) -> DataFrame:
    """Return actual, baseline and forecast demand per item for each of the `weeks` weeks starting at `cutoff`.

    `cutoff` must be a Sunday, and only items sold before it are included. The baseline is the item's mean
    demand over the `weeks` weeks before the cutoff. The smoothing rate and volume factor are chosen to
    minimize absolute error in a backtest on those same weeks.
    """
    if cutoff.isoweekday() != _SUNDAY:
        raise ValueError(f"weeks start on Sunday, which {cutoff} is not")
    demand = materialize(_aggregate_weekly_demand(headers, lines, cutoff))
    (rate, factor), (items, forecasts) = run_concurrently(
        demand.sparkSession,
        [lambda: _backtest(demand, weeks), lambda: _build_forecasts(demand, 0, weeks)],
    )
    return items.select("*", posexplode("actuals").alias("week", "actual")).select(
        "itemid",
        date_add(lit(cutoff), 7 * col("week")).alias("week_start"),
        "actual",
        "baseline",
        F.round(forecasts[rate] * factor, 9).alias("forecast"),
    )


def _aggregate_weekly_demand(
    headers: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Sum demand in base units per item and `week`, where week 0 starts at the cutoff."""
    week = floor(datediff("transdate", lit(cutoff)) / 7)
    quantity = col("quantity")
    ratio = coalesce("unitratio", lit(1))
    # Spark only keeps the product at scale 12 if the ratio is cast to a lower precision. Any realistic ratio fits.
    units = coalesce(
        quantity * ratio.try_cast("decimal(15,6)"),
        (quantity * ratio).cast("decimal(38,12)"),
    )
    return (
        lines.filter("itemid IS NOT NULL AND quantity > 0")
        .join(
            headers.filter("transdate IS NOT NULL").select(
                "invoiceid", week.alias("week")
            ),
            "invoiceid",
        )
        .groupBy("itemid", "week")
        .agg(F.sum(units).alias("demand"))
    )


def _build_forecasts(
    weekly_demand: DataFrame, origin: int, weeks: int
) -> tuple[DataFrame, dict[float, Column]]:
    """Return the items sold before week `origin` and a weekly forecast expression for each smoothing rate."""
    week = col("week") - origin
    demand = col("demand")
    past_demand = when(week < 0, demand).cast("double")
    levels = {
        f"level_{i}": _sum_as_double(past_demand * F.pow(1 - rate, -1 - week))
        for i, rate in enumerate(SMOOTHING_RATES)
    }
    item_stats = weekly_demand.groupBy("itemid").agg(
        F.min(week).alias("first_week"),
        (_sum_as_double(when(week.between(-weeks, -1), demand)) / weeks).alias(
            "baseline"
        ),
        array(
            *(_sum_as_double(when(week == offset, demand)) for offset in range(weeks))
        ).alias("actuals"),
        # A negative unit ratio produces negative demand. It is reported as is, but forecasts are clamped at zero.
        *(greatest(level, lit(0.0)).alias(name) for name, level in levels.items()),
    )
    items = materialize(item_stats.filter("first_week < 0"))
    volume, *level_totals = items.agg(
        *(_sum_as_double(greatest(name, lit(0.0))) for name in ["baseline", *levels])
    ).first()
    return items, {
        rate: col(level) * (volume / level_total if level_total else 0.0)
        for rate, level, level_total in zip(
            SMOOTHING_RATES, levels, level_totals, strict=True
        )
    }


def _backtest(weekly_demand: DataFrame, weeks: int) -> tuple[float, float]:
    """Return the smoothing rate and volume factor with the lowest error over the `weeks` weeks before the cutoff."""
    items, forecasts = _build_forecasts(weekly_demand, -weeks, weeks)
    candidates = list(product(SMOOTHING_RATES, VOLUME_FACTORS))
    error_exprs = (
        _sum_as_double(F.abs(forecasts[rate] * factor - col("actual")))
        for rate, factor in candidates
    )
    errors = items.withColumn("actual", explode("actuals")).agg(*error_exprs).first()
    return next(
        candidate
        for candidate, error in zip(candidates, errors, strict=True)
        if isclose(error, min(errors))
    )


def _sum_as_double(value: Column) -> Column:
    return zeroifnull(F.sum(value)).cast("double")
