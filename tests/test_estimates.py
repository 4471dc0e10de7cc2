"""Tests comparing approximate aggregations and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from orderstrata import to_silver
from orderstrata.analytics import queries, sql
from orderstrata.history import build_silver_history
from orderstrata.quality.audit import stratified_sample
from orderstrata.quality.queries import (
    approx_duplicate_check,
    approx_hot_keys,
    audit_sample,
)
from orderstrata.quality.sql import EXACT_KEY_COUNTS, EXACT_ORDER_COUNTS
from tests.support import assert_same_rows, create_dataframe, order, run_sql, sort_rows


def assert_close(estimated, exact, rel_tol: float) -> None:
    """Assert rows match, allowing the last column a relative error of ``rel_tol`` or a difference of 2."""
    for actual, expected in zip(
        sort_rows(estimated), sort_rows(exact.fetchall()), strict=True
    ):
        assert actual[:-1] == expected[:-1]
        assert abs(actual[-1] - expected[-1]) <= max(2, rel_tol * expected[-1])


def test_approx_distinct_customers(spark, data_dir):
    exact = run_sql(sql.EXACT_DISTINCT_CUSTOMERS, data_dir)
    assert_close(queries.approx_distinct_customers(spark, data_dir), exact, 0.05)


def test_approx_rolling_customers(spark, data_dir):
    exact = run_sql(sql.EXACT_ROLLING_CUSTOMERS, data_dir)
    assert_close(queries.approx_rolling_customers(spark, data_dir), exact, 0.05)


def test_sketches_stay_accurate_at_high_cardinality(spark, larger_shop_data):
    exact = run_sql(sql.EXACT_DISTINCT_CUSTOMERS, larger_shop_data)
    assert_close(
        queries.approx_distinct_customers(spark, larger_shop_data), exact, 0.05
    )


def test_approx_duplicate_share(spark, data_dir):
    estimates = approx_duplicate_check(spark, data_dir)
    assert_close(
        estimates.drop("duplicate_share"), run_sql(EXACT_ORDER_COUNTS, data_dir), 0.03
    )
    for _, row_count, order_count, duplicate_share in estimates.collect():
        assert 1 <= order_count <= row_count
        assert duplicate_share == (row_count - order_count) / row_count


def assert_finds_hot_keys(spark, data_dir: str) -> None:
    """Assert all keys with at least 0.2% of rows are found, with count errors within 0.1% of rows."""
    [(row_count,)] = run_sql("SELECT count(*) FROM raw_orders", data_dir).fetchall()
    exact = {row[:2]: row[2] for row in run_sql(EXACT_KEY_COUNTS, data_dir).fetchall()}
    estimates = {
        row[:2]: row.approx_rows for row in approx_hot_keys(spark, data_dir).collect()
    }
    assert {key for key, count in exact.items() if count * 500 >= row_count} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert exact[key] * 1000 >= row_count
        assert 0 <= (estimate - exact[key]) * 1000 <= row_count


def test_approx_hot_keys(spark, data_dir):
    assert_finds_hot_keys(spark, data_dir)


def test_approx_hot_keys_when_cardinality_exceeds_sketch_capacity(
    spark, larger_shop_data
):
    assert_finds_hot_keys(spark, larger_shop_data)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = dict(run_sql(sql.SORTED_ORDER_VALUES, data_dir).fetchall())
    estimates = queries.approx_order_value_percentiles(spark, data_dir).collect()
    assert Counter(row.country for row in estimates) == Counter(list(exact))
    for country, count, *percentiles in estimates:
        values = exact[country]
        assert count == len(values)
        assert percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_audit_sample_has_expected_size_and_weight_per_stratum(spark, data_dir):
    silver = build_silver_history(spark, data_dir).select(
        "order_id", "country", "status", "net_revenue"
    )
    orders = set(map(tuple, silver.collect()))
    stratum_sizes = Counter((country, status) for _, country, status, _ in orders)
    sample = audit_sample(spark, data_dir).collect()

    assert len({row[:4] for row in sample} & orders) == len(sample)
    sample_sizes = Counter((row.country, row.status) for row in sample)
    assert sample_sizes == {
        stratum: min(size, 20) for stratum, size in stratum_sizes.items()
    }
    for row in sample:
        stratum = row.country, row.status
        assert row[4:] == (
            stratum_sizes[stratum],
            stratum_sizes[stratum] / sample_sizes[stratum],
        )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    silver = to_silver(create_dataframe(spark, [order(n) for n in range(4000)]))
    sample = stratified_sample(silver, per_stratum=400, seed=1)
    assert_same_rows(
        stratified_sample(silver.repartition(3), per_stratum=400, seed=1), sample
    )
    assert (
        sample.intersect(stratified_sample(silver, per_stratum=400, seed=2)).count()
        < 80
    )
    quartile_counts = Counter(row.order_id // 1000 for row in sample.collect())
    assert all(70 <= quartile_counts[quartile] <= 130 for quartile in range(4))
