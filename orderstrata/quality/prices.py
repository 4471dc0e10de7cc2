"""Detect price outliers that pass the revenue check and compute each product's normal price range."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderstrata.functions.money import safe_divide
from orderstrata.functions.text import first_matching_label
from orderstrata.operators.lookup import join_lookup, join_stored_lookup
from orderstrata.operators.running import RangePartitionedWindow
from orderstrata.schemas import PRICE_TYPE
from orderstrata.sources.workspace import materialise

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def compute_median_prices(priced_orders: DataFrame) -> DataFrame:
    """Compute the exact lower ``median_price`` and the ``price_count`` for each product.

    Counts per price are sorted after a null-price subtotal row holding the product's total, n.
    A running sum starts at -n and adds 2 per order, so it first becomes non-negative at the median.
    """
    count = col("count")
    is_total = col("unit_price").isNull()
    keys = ["product", "unit_price"]
    price_counts = priced_orders.groupingSets([keys, ["product"]], *keys).count()
    price_window = RangePartitionedWindow.of(
        price_counts, ["unit_price"], partition_by="product"
    ).running(
        sums={"balance": when(is_total, -count).otherwise(2 * count)},
        maxima_before={"price_count": when(is_total, count)},
    )
    return price_window.rows.filter(col("balance").between(0, 2 * count - 1)).select(
        "product", col("unit_price").alias("median_price"), "price_count"
    )


def find_mispriced_orders(
    silver: DataFrame, factor: int = 5, min_prices: int = 5
) -> DataFrame:
    """Find orders priced at least ``factor`` times above or below their product's median.

    Products with fewer than ``min_prices`` prices or a non-positive median are skipped.
    """
    price = col("unit_price")
    median = col("median_price")
    priced_orders = silver.filter(price.isNotNull()).select(
        "order_id", "product", "unit_price"
    )
    priced_orders = materialise(priced_orders, "prices")
    medians = compute_median_prices(priced_orders).filter(
        (col("price_count") >= min_prices) & (median > 0)
    )
    direction = first_matching_label(
        {"high": price >= median * factor, "low": price * factor <= median}
    )
    return (
        join_lookup(priced_orders, medians, ["product"])
        .select(*priced_orders.columns, "median_price", direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )


def price_bands(silver: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute each product's price range using iterative sigma clipping.

    Each iteration removes prices more than ``sigmas`` population standard deviations from the mean
    of the remaining prices, until convergence. Iterations use counts per product and price rather
    than individual orders, and only process products that still have outliers.
    """
    price_counts = materialise(
        silver.filter(col("unit_price").isNotNull())
        .groupBy("product", (col("unit_price") * 100).cast("long").alias("cents"))
        .count(),
        "price-counts",
    )
    has_outliers = (col("low") < col("keep_from")) | (col("high") > col("keep_to"))
    remaining_counts = price_counts.withColumns(
        {"keep_from": col("cents"), "keep_to": col("cents")}
    )
    converged = []
    while True:
        bands = materialise(_sigma_clip_once(remaining_counts, sigmas), "price-bands")
        converged.append(
            bands.filter(~has_outliers).withColumn("round_count", lit(len(converged)))
        )
        unconverged = bands.filter(has_outliers).select(
            "product", "keep_from", "keep_to"
        )
        if unconverged.isEmpty():
            break
        remaining_counts = join_stored_lookup(price_counts, unconverged, ["product"])

    return reduce(DataFrame.unionByName, converged).select(
        "product",
        col("n").alias("kept_orders"),
        "removed_orders",
        "round_count",
        (col("low").cast(_INTEGER_DECIMAL_TYPE) / 100)
        .cast(PRICE_TYPE)
        .alias("low_price"),
        (col("high").cast(_INTEGER_DECIMAL_TYPE) / 100)
        .cast(PRICE_TYPE)
        .alias("high_price"),
        safe_divide(col("total"), col("n") * 100).alias("mean_price"),
    )


def _sigma_clip_once(price_counts: DataFrame, sigmas: int) -> DataFrame:
    """Aggregate the prices between ``keep_from`` and ``keep_to``, then tighten those bounds."""
    in_bounds = col("cents").between(col("keep_from"), col("keep_to"))
    cents = when(in_bounds, col("cents"))
    weight = when(in_bounds, col("count"))
    moments = price_counts.groupBy("product").agg(
        F.sum(weight).alias("n"),
        (F.sum("count") - F.sum(weight)).alias("removed_orders"),
        F.sum(weight.cast(_INTEGER_DECIMAL_TYPE) * cents).alias("total"),
        F.sum(weight.cast(_INTEGER_DECIMAL_TYPE) * cents * cents).alias("squares"),
        F.min(cents).alias("low"),
        F.max(cents).alias("high"),
    )
    return _with_outlier_bounds(moments, sigmas)


def _with_outlier_bounds(moments: DataFrame, sigmas: int) -> DataFrame:
    """Add the inclusive lower and upper bounds, in cents, for non-outlier prices.

    A price exactly ``sigmas`` standard deviations from the mean must be kept, which floating point
    cannot guarantee. Each bound is therefore estimated to within a cent, then refined with integer
    arithmetic. With the mean written as ``centre + rest / n``, ``spread`` the sum of squares around
    ``centre``, and k for ``sigmas``, the price ``centre + d`` is within bounds if and only if

        k^2 spread - n d^2 + 2 d rest  >=  (k^2 + 1) rest^2 / n
    """
    k2 = sigmas**2
    in_bounds_sql = f"{k2} * spread - cast(n AS {_INTEGER_DECIMAL_TYPE}) * d * d + 2 * d * rest >= margin"

    def build_valid_offsets_sql(estimate: str) -> str:
        rounded_sql = f"bigint(round({estimate}))"
        return f"filter(sequence({rounded_sql} - 1, {rounded_sql} + 1), d -> {in_bounds_sql})"

    return moments.selectExpr(
        "*",
        "total div n AS centre",
        f"total - cast(n AS {_INTEGER_DECIMAL_TYPE}) * centre AS rest",
        "squares - centre * (total + rest) AS spread",
        f"(rest * rest * {k2 + 1} + n - 1) div n AS margin",
        "double(rest) / n AS shift",
        f"{sigmas} * sqrt(greatest(double(spread) / n - shift * shift, 0)) AS reach",
        f"greatest(low, centre + array_min({build_valid_offsets_sql('shift - reach')})) AS keep_from",
        f"least(high, centre + array_max({build_valid_offsets_sql('shift + reach')})) AS keep_to",
    ).select(*moments.columns, "keep_from", "keep_to")
