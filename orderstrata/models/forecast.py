"""Daily order volume forecast per country, used as a baseline for the row-count check.

The forecast is the product of four factors: recent total volume, a seasonal factor from the same
period last year, the country's share of orders, and the day-of-week share.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    map_from_entries,
    percentile_approx,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
)

from orderstrata.functions.money import safe_divide
from orderstrata.sources.workspace import materialise

# All periods are whole weeks, so that weekly seasonality cancels out.
_WEEK_DAYS = 7
_LEVEL_DAYS = 4 * _WEEK_DAYS
_SHARE_DAYS = 13 * _WEEK_DAYS
_YEAR_DAYS = 52 * _WEEK_DAYS
_HISTORY_DAYS = _YEAR_DAYS + _LEVEL_DAYS + _WEEK_DAYS

# Smoothing pseudo-counts: the number of orders at which the data and the prior have equal weight.
_SEASON_PRIOR_ORDERS = 50
_WEEKDAY_PRIOR_ORDERS = 2000

_SPIKE_FACTOR = 4


def forecast_orders(
    silver: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date``, training only on earlier orders.

    Returns one row per day for each country with an earlier order. ``actual_orders`` is the order
    count in ``silver`` for that day, for comparison.
    """
    daily_counts = (
        silver.filter(col("order_date") < start_date + timedelta(horizon_days))
        .groupBy("country", datediff("order_date", lit(start_date)).alias("day"))
        .agg(F.count("*").alias("orders"))
    )
    daily_counts = materialise(_replace_spikes(daily_counts), "daily-orders")
    actual_entry = when(col("day") >= 0, struct("day", "orders"))
    country_stats = daily_counts.groupBy("country").agg(
        F.min("day").alias("first_seen"),
        _sum_orders_between(-_SHARE_DAYS, 0).alias("recent"),
        _sum_orders_by_weekday().alias("weekdays"),
        map_from_entries(collect_list(actual_entry)).alias("actual"),
    )

    shop, day = col("shop"), col("day")
    weekday = day % _WEEK_DAYS
    country_share = coalesce(safe_divide(col("recent"), shop["recent"]), lit(0.0))
    shop_weekday_share = (shop["weekdays"][weekday] + 1) / (
        _array_sum(shop["weekdays"]) + _WEEK_DAYS
    )
    weekday_share = (
        col("weekdays")[weekday] + shop_weekday_share * _WEEKDAY_PRIOR_ORDERS
    ) / (_array_sum(col("weekdays")) + _WEEKDAY_PRIOR_ORDERS)
    return (
        country_stats.filter(col("first_seen") < 0)
        .withColumn("shop", _forecast_total_volume(daily_counts, horizon_days).scalar())
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            "country",
            date_add(lit(start_date), day).alias("forecast_date"),
            coalesce(try_element_at("actual", day), lit(0)).alias("actual_orders"),
            (shop["weekly_volume"][day] * country_share * weekday_share).alias(
                "forecast_orders"
            ),
        )
    )


def check_volumes(
    forecasts: DataFrame, tolerance: float = 0.3, sigmas: float = 3
) -> DataFrame:
    """Add a ``min_orders`` threshold and a ``passed`` flag to each forecast row.

    The threshold allows for over-forecasting by ``tolerance`` and for ``sigmas`` standard
    deviations of Poisson noise, which avoids false alerts in low-volume countries.
    """
    adjusted_mean = col("forecast_orders") * (1 - tolerance)
    min_orders = greatest(ceil(adjusted_mean - sigmas * sqrt(adjusted_mean)), lit(0))
    return forecasts.withColumn("min_orders", min_orders).withColumn(
        "passed", col("actual_orders") >= col("min_orders")
    )


def _replace_spikes(daily_counts: DataFrame) -> DataFrame:
    """Replace historical daily counts far above a country's 90th percentile with its median.

    These outliers come from default dates or bulk imports and would distort weekly seasonality.
    """
    orders = col("orders")
    is_past = col("day").between(-_HISTORY_DAYS, -1)
    percentiles = percentile_approx(when(is_past, orders), [0.5, 0.9])
    median = col("levels")[0]
    p90 = col("levels")[1]
    is_spike = is_past & (orders > p90 * _SPIKE_FACTOR)
    return (
        daily_counts.withColumn(
            "levels", percentiles.over(Window.partitionBy("country"))
        )
        .withColumn("orders", when(is_spike, median).otherwise(orders))
        .drop("levels")
    )


def _forecast_total_volume(daily_counts: DataFrame, horizon_days: int) -> DataFrame:
    """Return one struct of global totals, with the forecast weekly volume centred on each day."""
    num_weeks = _LEVEL_DAYS / _WEEK_DAYS
    level = _sum_orders_between(-_LEVEL_DAYS, 0) / num_weeks
    prior_year_level = (
        _sum_orders_between(-_YEAR_DAYS - _LEVEL_DAYS, -_YEAR_DAYS) / num_weeks
    )
    # If the shop opened during that period, its ramp-up would be mistaken for seasonality.
    was_open = _sum_orders_between(-_HISTORY_DAYS, -_YEAR_DAYS - _LEVEL_DAYS) > 0

    def forecast_weekly_volume(day: Column) -> Column:
        start = day - _YEAR_DAYS - _WEEK_DAYS // 2
        week = F.filter(
            "history", lambda entry: entry["day"].between(start, start + _WEEK_DAYS - 1)
        )
        past_volume = _array_sum(week["orders"])
        past_level = col("level_a_year_ago")
        ratio = (past_volume + _SEASON_PRIOR_ORDERS) / (
            past_level + _SEASON_PRIOR_ORDERS
        )
        seasonality = when(
            col("was_open") & (start + _WEEK_DAYS <= 0), ratio
        ).otherwise(1.0)
        return col("level") * seasonality

    daily_totals = (
        daily_counts.filter(col("day").between(-_HISTORY_DAYS, -1))
        .groupBy("day")
        .agg(F.sum("orders").alias("orders"))
    )
    volumes = transform(sequence(lit(0), lit(horizon_days - 1)), forecast_weekly_volume)
    return daily_totals.agg(
        collect_list(struct("day", "orders")).alias("history"),
        level.alias("level"),
        prior_year_level.alias("level_a_year_ago"),
        was_open.alias("was_open"),
        _sum_orders_between(-_SHARE_DAYS, 0).alias("recent"),
        _sum_orders_by_weekday().alias("weekdays"),
    ).select(struct("recent", "weekdays", volumes.alias("weekly_volume")))


def _sum_orders_where(condition: Column) -> Column:
    return coalesce(F.sum(when(condition, col("orders"))), lit(0))


def _sum_orders_between(start: int, end: int) -> Column:
    """Sum the orders from day ``start`` (inclusive) to day ``end`` (exclusive)."""
    return _sum_orders_where(col("day").between(start, end - 1))


def _sum_orders_by_weekday() -> Column:
    """Sum the past year's orders into an array by weekday, starting with the weekday of day 0."""
    in_past_year = col("day").between(-_YEAR_DAYS, -1)
    weekday = pmod("day", lit(_WEEK_DAYS))
    return array(
        *(
            _sum_orders_where(in_past_year & (weekday == index))
            for index in range(_WEEK_DAYS)
        )
    )


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)
