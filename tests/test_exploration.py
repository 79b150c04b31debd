from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.support import assert_rank_within_tolerance, assert_same_rows, frame, values
from tillstar.cleaning.features import with_line_features
from tillstar.cleaning.orders import clean_orders
from tillstar.exploration import charts, correlation, queries, statistics
from tillstar.schema import DOUBLE, TEXT, struct_of
from tillstar.session import create_small_dataframe
from tillstar.sources.tables import read_order_sheet


def lines(spark, *rows):
    return with_line_features(frame(spark, "order_sheet", rows))


def test_summary_statistics_for_single_value_and_all_null_columns(spark):
    summary = statistics.summary_statistics(
        lines(spark, {"sales": 0.125}), ["sales", "profit"]
    )
    expected = [("sales", 1, 0.12, None, *[0.12] * 5), ("profit", 0, *[None] * 7)]
    assert_same_rows(statistics.round_for_display(summary).collect(), expected)


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(500, 3)).cumsum(axis=1) + 1e6, columns=["a", "b", "c"]
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.3)
    pdf["flat_with_a"] = np.where(pdf["a"].isna(), rng.random(500), 0.1)
    pdf["absent"] = math.nan
    schema = struct_of(**dict.fromkeys(pdf.columns, DOUBLE))
    df = create_small_dataframe(spark, pdf.itertuples(index=False), schema).repartition(
        7
    )
    expected = pdf.corr()
    matrix = correlation.correlation_matrix(df, schema.names).collect()
    assert len(matrix) == 25
    for a, b, r in matrix:
        assert r == (
            None if math.isnan(expected[a][b]) else pytest.approx(expected[a][b])
        )


def test_kpi_summary_formats_values(spark):
    row = {"order_id": "a", "sales": 1_234_567.891, "profit": -1234.5, "quantity": 1234}
    assert dict(
        statistics.kpi_summary(lines(spark, row, {"order_id": "A"})).collect()
    ) == {
        "Total Revenue": "$1,234,567.89",
        "Total Profit": "$-1,234.50",
        "Overall Profit Margin": "-0.10%",
        "Total Orders": "2",
        "Units Sold": "1,234",
        "Avg Shipping Time": None,
    }
    assert values(statistics.kpi_summary(lines(spark)), "value")[:3] == [
        "$0.00",
        "$0.00",
        None,
    ]


def test_box_plot_whiskers_use_observed_values_clamped_to_quartiles(spark):
    rows = [("a", x) for x in (1, 2, 3, 4, 100)] + [("b", x) for x in (0, 0, 0, 100)]
    df = create_small_dataframe(spark, rows, struct_of(g=TEXT, x=DOUBLE))
    stats_df = statistics.box_statistics(df, "g", "x")
    assert_same_rows(
        stats_df.collect(), [("a", 2, 3, 4, 1, 4, 1), ("b", 0, 0, 25, 0, 25, 1)]
    )


def test_approximate_quartiles_per_segment(spark, data_dir):
    orders = pd.read_parquet(f"{data_dir}/order_sheet.parquet").dropna(
        subset=["segment", "profit"]
    )
    quartiles = queries.approx_segment_profit_quartiles(spark, data_dir)
    rows_by_segment = {row.segment: row for row in quartiles.collect()}
    assert set(rows_by_segment) == set(orders["segment"])
    for segment, profit in orders.groupby("segment")["profit"]:
        row = rows_by_segment[segment]
        assert row.value_count == len(profit)
        assert (row.min_profit, row.max_profit) == (profit.min(), profit.max())
        assert_rank_within_tolerance(
            profit, {0.25: row.q1, 0.5: row.median, 0.75: row.q3}
        )


def test_region_margin_is_mean_of_line_margins(spark):
    rows = [{"region": "R", "profit": p, "sales": s} for p, s in [(1, 10), (50, 100)]]
    assert_same_rows(charts.region_margin(lines(spark, *rows)).collect(), [("R", 0.3)])


def test_sales_tier_counts_include_empty_tiers(spark):
    cleaned = clean_orders(
        frame(spark, "order_sheet", [{"sales": 1}, {"sales": 2}, {}])
    )
    expected = [("Low", 1), ("Medium", 0), ("High", 1)]
    assert_same_rows(charts.sales_tier_counts(cleaned).collect(), expected)


def test_chart_data_is_sorted_for_plotting(spark, data_dir):
    cleaned = clean_orders(read_order_sheet(spark, data_dir))
    for chart_query, column, descending in [
        (charts.monthly_sales, "year_month", False),
        (charts.discount_profit_curve, "discount", False),
        (charts.subcategory_profit, "profit", False),
        (charts.top_states, "sales", True),
    ]:
        actual = values(chart_query(cleaned), column)
        assert actual == sorted(actual, reverse=descending)
