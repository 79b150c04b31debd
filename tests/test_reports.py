from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.stars import make_star
from tests.support import (
    assert_same_rows,
    executed_plan,
    frame,
    line,
    rows_read,
    run_duckdb_query,
    values,
)
from tillstar.reports import (
    customers,
    duckdb_sql,
    kpis,
    lines,
    products,
    profitability,
    trends,
)
from tillstar.reports.discounting import cap_impact, profit_bridge
from tillstar.reports.queries import approx_distinct_kpis
from tillstar.warehouse.star import StarSchema


def make_star_with_overrides(spark, *overrides):
    return make_star(
        spark, [line(n, **override) for n, override in enumerate(overrides)]
    )


def test_low_margin_tier_bounds_are_inclusive(spark):
    star = make_star_with_overrides(
        spark, *({"profit": p} for p in ("-0.0001", "0", "20", "20.0001"))
    )
    actual = values(
        profitability.profit_tier_counts(star), "profit_tier", "num_order_lines"
    )
    assert actual == [("Healthy Margin", 1), ("Loss", 1), ("Low Margin", 2)]


def test_margin_tiers_use_unrounded_margin(spark):
    cases = [
        ("100", "9.996", Decimal("10.00"), "Thin Margin"),
        ("100", "10", Decimal("10.00"), "Profitable"),
        ("100", "-0.125", Decimal("-0.13"), "Loss-Making"),
        ("0", "-1", None, "Loss-Making"),
        ("0", "1", None, None),
    ]
    star = make_star_with_overrides(
        spark, *({"sales": s, "profit": p, "sub_category": p} for s, p, *_ in cases)
    )
    tiers = values(
        profitability.subcategory_margin_tiers(star), "profit_margin_pct", "margin_tier"
    )
    assert_same_rows(tiers, [case[2:] for case in cases])


def test_average_discount_is_rounded_only_once(spark):
    star = make_star_with_overrides(spark, {"discount": "1"}, *[{}] * 2000)
    for report in (profitability.discount_by_outcome, kpis.by_category_and_year):
        assert values(report(star), "avg_discount") == [Decimal("0.000")]


def test_above_average_lines_strictly_exceed_unrounded_mean(spark):
    for amounts, expected in [
        (("1", "2", "3"), [2]),
        (("-0.0002", "-0.0001", "-0.0001"), [1, 2]),
    ]:
        star = make_star_with_overrides(
            spark, *({"sales": amount} for amount in amounts)
        )
        assert values(lines.above_average_lines(star), "sales_key") == expected


def test_customers_above_segment_keeps_duplicate_names_and_omits_single_customer_segments(
    spark,
):
    profits = [
        ("a", "Trade", 9),
        ("b", "Trade", 9),
        ("c", "Trade", 0),
        ("d", "Reseller", 99),
    ]
    star = make_star_with_overrides(
        spark, *({"customer_id": c, "segment": s, "profit": p} for c, s, p in profits)
    )
    actual = customers.customers_above_segment(star).collect()
    assert_same_rows(actual, [("Ada Example", "Trade", 9)] * 2)


def test_top_months_includes_ties_and_top_customers_breaks_ties(spark):
    overrides = [
        {
            "customer_id": name,
            "customer_name": name,
            "order_date": date(2024, month, 1),
            "sales": s,
        }
        for name, month, s in [("z", 1, 9), ("b", 2, 5), ("B", 3, 5), ("a", 4, 1)]
    ]
    star = make_star_with_overrides(spark, *overrides)
    assert values(trends.top_months(star, n=2), "sales_rank") == [1, 2, 2]
    assert values(customers.top_customers(star, n=2), "customer_name") == ["z", "B"]


def test_monthly_growth_skips_missing_months_and_is_null_after_zero_sales(spark):
    months = [(2023, 12, 100), (2024, 2, 0), (2024, 3, -50), (2024, 4, 50)]
    star = make_star_with_overrides(
        spark, *({"order_date": date(y, m, 9), "sales": s} for y, m, s in months)
    )
    assert values(trends.monthly_growth(star), "mom_growth_pct") == [
        None,
        -100,
        None,
        -200,
    ]


def test_multi_day_order_counts_once_per_date_range(spark):
    star = make_star_with_overrides(
        spark, *({"order_date": date(2024, 1, day)} for day in (1, 5, 9))
    )
    periods = [
        {
            "period_id": n,
            "start_date": date(2024, 1, start),
            "end_date": date(2024, 1, end),
        }
        for n, (start, end) in enumerate([(1, 9), (2, 9), (5, 5), (6, 8), (9, 1)])
    ]
    actual = kpis.by_date_range(star, frame(spark, "kpi_periods", periods)).orderBy(
        "period_id"
    )
    expected = [(1, 30), (1, 20), (1, 10), (0, None), (0, None)]
    assert values(actual, "total_orders", "avg_order_value") == expected


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_estimates_from_daily_summaries_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {
        row[0]: row
        for row in run_duckdb_query(data_dir, duckdb_sql.DISTINCT_COUNTS_BY_DATE_RANGE)
    }
    estimates = approx_distinct_kpis(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in estimates], [row[:3] for row in exact.values()]
    )
    for row in estimates:
        assert row[3:] == pytest.approx(exact[row.period_id][3:], rel=0.05)


def test_identity_groups_do_not_match_product_ids_to_names(spark):
    members = [("1", "a"), ("1", "b"), ("2", "b"), ("a", "1")]
    star = make_star_with_overrides(
        spark, *({"product_id": i, "product_name": name} for i, name in members)
    )
    actual = products.identity_groups(star).orderBy("product_key")
    expected = [(1, 3, 30)] * 3 + [(4, 1, 10)]
    assert values(actual, "group_key", "group_size", "group_revenue") == expected


@pytest.mark.parametrize(
    ("report", "column", "descending"),
    [
        (profitability.region_category_profit, "total_profit", True),
        (profitability.subcategory_margin_tiers, "profit_margin_pct", False),
        (customers.customer_order_counts, "order_count", True),
        (customers.segment_order_value, "total_sales", True),
        (customers.top_customers, "spend_rank", False),
        (products.top_products, "total_revenue", True),
        (trends.yearly_trend, "calendar_year", False),
    ],
)
def test_reports_are_sorted(spark, data_dir, report, column, descending):
    actual = [
        v
        for v in values(report(StarSchema.from_folder(spark, data_dir)), column)
        if v is not None
    ]
    assert actual == sorted(actual, reverse=descending)


def test_report_prunes_unused_columns_from_shared_aggregate(spark, data_dir):
    plan = executed_plan(
        customers.top_customers(StarSchema.from_folder(spark, data_dir))
    )
    assert "ReadSchema: struct<customer_key:bigint,sales:decimal(10,4)>" in plan
    assert "TakeOrderedAndProject" in plan and "order_id" not in plan


def test_discount_cap_reprices_only_lines_above_limit(spark):
    rows = [(50, "0.5", -5), (-6, "0.4", -1), (80, "0.2", 10), (0, "1", -9)]
    star = make_star_with_overrides(
        spark, *({"sales": s, "discount": d, "profit": p} for s, d, p in rows)
    )
    # At the capped discount, list prices of 100 and -10 yield sales of 80 and -8.
    expected = [("Garden", "Bulbs", 4, 2, 1, 124, -5, 152.0, 23.0, 28.0)]
    assert_same_rows(cap_impact(star).collect(), expected)
    assert values(cap_impact(star, limit=Decimal("0.5")), "profit_gain") == [0]


def test_profit_bridge_matches_manual_calculation(spark):
    rows = [
        (2020, "A", 100, "0", 40),
        (2021, "A", 150, "0.25", 50),
        (2021, "B", 100, "0", 10),
    ]
    overrides = (
        dict(
            order_date=date(year, 1, 1),
            product_id=product,
            sales=s,
            discount=d,
            profit=p,
        )
        for year, product, s, d, p in [*rows, (2023, "A", 1, "0", 1)]
    )
    # Total list value triples. Product A's doubles, with 50 in discounts and costs of 100, not 120.
    expected = [("Garden", 2021, 40, 60, 20, 80.0, -50.0, 20.0, -30.0)]
    assert_same_rows(
        profit_bridge(make_star_with_overrides(spark, *overrides)).collect(), expected
    )


@pytest.mark.parametrize("report", [customers.customers_above_segment, kpis.rollup])
def test_report_scans_fact_table_once(spark, data_dir, report):
    star = StarSchema.from_folder(spark, data_dir)
    with rows_read(spark) as counts:
        report(star).collect()
    fact_count = star.fact.count()
    assert [count for count in counts if count > 0.9 * fact_count] == [fact_count]


def test_daily_sketches_preserve_input_partitions_and_merge_in_two_levels(
    spark, data_dir
):
    plan = executed_plan(kpis.daily_summaries(StarSchema.from_folder(spark, data_dir)))
    assert "Coalesce" not in plan and "partial_hll_union_agg" in plan
