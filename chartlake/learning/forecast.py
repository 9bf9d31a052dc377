"""Forecast monthly visit volumes for all sites at once using per-site Spark aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.volumes import count_by_site_and_month
from chartlake.workspace import materialize

_MONTHS_PER_YEAR = 12
# Visit count at which site and global growth rates get equal weight, given a full history.
_PRIOR_VISITS = 300


def forecast_year(
    encounters: DataFrame, year: int, history_years: int = 5
) -> DataFrame:
    """Return each site's monthly forecast for ``year`` with the actual and prior-year counts.

    The model is fitted on earlier years only. A forecast is the product of the site's level, a
    linear trend and a seasonal factor. Seasonality is shared across sites and small sites' trends
    are shrunk towards the global trend, since low volumes are too noisy to estimate either.
    """
    history_months = history_years * _MONTHS_PER_YEAR
    first_month = F.make_date(F.lit(year - history_years), F.lit(1), F.lit(1))
    # Column t is the zero-based month index from the start of the history window.
    counts = materialize(
        count_by_site_and_month(encounters)
        .withColumn("t", F.months_between("month_start", first_month).cast("int"))
        .where(F.col("t").between(0, history_months + _MONTHS_PER_YEAR - 1))
    )
    history = counts.where(F.col("t") < history_months)
    seasonality, global_growth = _fit_global_seasonality_and_growth(
        history, history_months
    )
    seasonal_factor = F.element_at(
        F.lit(seasonality), F.col("t") % _MONTHS_PER_YEAR + 1
    )
    trends = _fit_site_trends(history, history_months, seasonal_factor, global_growth)
    forecast = F.expr("level * (1 + growth * (t - middle))") * seasonal_factor

    observed = (
        counts.where(F.col("t") >= history_months - _MONTHS_PER_YEAR)
        .groupBy(
            "organization_id",
            (history_months + F.col("t") % _MONTHS_PER_YEAR).alias("t"),
        )
        .agg(
            F.expr(
                f"sum(if(year(month_start) = {year}, encounter_count, 0)) AS actual_count"
            ),
            F.expr(
                f"sum(if(year(month_start) < {year}, encounter_count, 0)) AS prior_year_count"
            ),
        )
    )
    months = trends.withColumn(
        "t",
        F.explode(
            F.lit(list(range(history_months, history_months + _MONTHS_PER_YEAR)))
        ),
    )
    return months.join(observed, ["organization_id", "t"], "left").select(
        "organization_id",
        F.add_months(first_month, F.col("t")).alias("month_start"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("actual_count", "prior_year_count")
        ),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_count"),
    )


def _fit_site_trends(
    history: DataFrame,
    history_months: int,
    seasonal_factor: Column,
    global_growth: float,
) -> DataFrame:
    """Fit each site's ``level`` at its history midpoint and its relative monthly ``growth``.

    Uses least squares over all months from the site's first year onwards. Months without visits
    contribute nothing to the sums, so they do not need to be zero-filled.
    """
    deseasonalized = F.col("encounter_count") / seasonal_factor
    sums = history.groupBy("organization_id").agg(
        F.sum(deseasonalized).alias("visits"),
        F.sum(deseasonalized * F.col("t")).alias("moment"),
        F.expr(f"{history_months} - min(t - t % {_MONTHS_PER_YEAR})").alias("months"),
    )
    return sums.selectExpr(
        "organization_id",
        "visits / months AS level",
        f"{history_months} - (months + 1) / 2 AS middle",
        "(months * months - 1) / 12 AS variance_of_time",
        "(moment / visits - middle) / variance_of_time AS own_growth",
        f"visits / (visits + {_PRIOR_VISITS}) * months / {history_months} AS trust",
        f"trust * own_growth + (1 - trust) * {global_growth}D AS growth",
    )


def _fit_global_seasonality_and_growth(
    history: DataFrame, history_months: int
) -> tuple[list[float], float]:
    """Fit the twelve seasonal factors and the relative monthly growth across all sites."""
    totals = np.zeros(history_months)
    for month, visits in (
        history.groupBy("t").sum("encounter_count").take(history_months)
    ):
        totals[month] = visits
    time = np.arange(history_months)
    seasonality = np.ones(_MONTHS_PER_YEAR)
    for _ in range(2):
        slope, intercept = np.polyfit(
            time, totals / seasonality[time % _MONTHS_PER_YEAR], 1
        )
        trend = np.maximum(intercept + slope * time, 0)
        observed, expected = (
            x.reshape(-1, _MONTHS_PER_YEAR).sum(axis=0) + 1 for x in (totals, trend)
        )
        seasonality = observed / expected
    return seasonality.tolist(), float(slope / max(totals.mean(), 1))
