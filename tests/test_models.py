from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.stars import make_star
from tests.support import assert_same_rows, frame, line, run_duckdb_query, values
from tillstar.cleaning.duckdb_sql import CLEANED_SHEET
from tillstar.models import (
    duckdb_sql,
    forecast,
    loss_lines,
    queries,
    regression,
    repeat_purchase,
)
from tillstar.schema import DOUBLE, STAGING, struct_of
from tillstar.session import create_small_dataframe
from tillstar.warehouse.star import StarSchema


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def area_under_roc(labels: pd.Series, score: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (score.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_profit_regression_matches_numpy_least_squares(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = ", ".join(regression.PROFIT_PREDICTORS)
    pdf = pd.DataFrame(
        run_duckdb_query(data_dir, f"SELECT 1, {columns}, profit FROM {CLEANED_SHEET}")
    )
    design_matrix, profit = np.split(pdf.dropna().to_numpy(float), [-1], axis=1)
    coefficients, residual, *_ = np.linalg.lstsq(design_matrix, profit)
    r_squared = 1 - residual[0] / (profit.var() * len(profit))
    terms = zip(
        ("intercept", *regression.PROFIT_PREDICTORS), coefficients.flat, strict=True
    )
    expected = [(*term, len(profit), r_squared) for term in terms]
    assert_same_rows(
        queries.profit_driver_regression(spark, data_dir).collect(), expected
    )


@pytest.mark.parametrize(
    ("rows", "coefficients"),
    [
        pytest.param([], [None] * 3, id="no rows"),
        pytest.param([(1, 2, 3), (2, 1, 5)], [None] * 3, id="too few rows"),
        pytest.param(
            [(n, 0.1, n * n) for n in range(9)], [None] * 3, id="constant predictor"
        ),
        pytest.param(
            [(n, 3 - n / 7, n * n) for n in range(9)], [None] * 3, id="collinear"
        ),
        pytest.param(
            [(n, n * n, 0.1) for n in range(9)], [0.1, 0.0, 0.0], id="constant target"
        ),
    ],
)
def test_degenerate_regressions(spark, rows, coefficients):
    df = create_small_dataframe(spark, rows, struct_of(a=DOUBLE, b=DOUBLE, y=DOUBLE))
    terms = zip(("intercept", "a", "b"), coefficients, strict=True)
    fit = regression.fit_least_squares(df, "y", ["a", "b"])
    assert_same_rows(fit.collect(), [(*term, len(rows), None) for term in terms])


def test_break_even_requires_two_distinct_discounts_and_negative_slope(spark):
    cases = [
        ("falls", "0", 2),
        ("falls", "0.5", -3),
        ("rises", "0", 1),
        ("rises", "0.5", 2),
    ]
    cases += [("single", "0.1", 1), ("single", "0.1", 2), ("single", "0.1", 4)]
    lines = [
        line(n, sub_category=s, discount=d, profit=p)
        for n, (s, d, p) in enumerate(cases)
    ]
    actual = regression.discount_break_even(make_star(spark, lines))
    expected = [("falls", -1.0, 0.2), ("rises", 0.2, None), ("single", None, None)]
    assert_same_rows(
        values(actual, "sub_category", "slope", "break_even_discount"), expected
    )


def test_loss_model_outperforms_baselines_on_holdout_year(spark, data_dir, tmp_path):
    star = StarSchema.from_folder(spark, data_dir)
    model_path = str(tmp_path / "model")
    scored = loss_lines.train_and_score_latest_year(star, model_path).toPandas()
    columns = ["sales_key", "lost", "discount", "is_latest"]
    lines = pd.DataFrame(
        run_duckdb_query(data_dir, duckdb_sql.LINE_OUTCOMES), columns=columns
    )
    holdout = lines[lines.is_latest].merge(
        scored, on="sales_key", how="outer", validate="1:1"
    )
    labels = holdout.lost
    probability = holdout.loss_probability
    assert (labels == holdout.is_loss).all() and probability.between(0, 1).all()
    assert area_under_roc(labels, probability) > area_under_roc(
        labels, holdout.discount
    )
    assert (
        log_loss(labels, probability)
        < log_loss(labels, lines[~lines.is_latest].lost.mean()) / 2
    )

    unseen = [
        line(n, category="Unseen", discount=d) for n, d in enumerate(["0", "0.7"])
    ]
    predictions = loss_lines.score_lines(
        frame(spark, STAGING, unseen), model_path, key="row_id"
    )
    full_price_prob, discounted_prob = values(
        predictions.orderBy("row_id"), "loss_probability"
    )
    assert 0 < full_price_prob < 0.5 < discounted_prob < 1


def test_holdout_profit_does_not_leak_into_predictions(spark, odd_dir, tmp_path):
    star = StarSchema.from_folder(spark, odd_dir)
    flipped_profit = expr("if(order_date_key > 20240000, -profit, profit)")
    scores = [
        loss_lines.train_and_score_latest_year(
            star.with_fact(fact), str(tmp_path / name)
        )
        for name, fact in [
            ("a", star.fact),
            ("b", star.fact.withColumn("profit", flipped_profit)),
        ]
    ]
    assert_same_rows(
        *(values(scored, "sales_key", "loss_probability") for scored in scores)
    )


@pytest.mark.parametrize(
    "query", [queries.loss_line_classifier, queries.repeat_purchase_model]
)
def test_classifier_can_be_rerun_with_same_output_path(spark, odd_dir, tmp_path, query):
    assert_same_rows(
        *(query(spark, odd_dir, str(tmp_path)).collect() for _ in range(2))
    )
    assert len(list(tmp_path.glob("*/version_*"))) == 2


@pytest.mark.parametrize(("years", "chance"), [([2024], 0.5), ([2023, 2024], 0)])
def test_loss_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, years, chance
):
    star = make_star(spark, [line(year, order_date=date(year, 1, 1)) for year in years])
    scored = loss_lines.train_and_score_latest_year(star, str(tmp_path / "model"))
    assert_same_rows(scored.collect(), [(2024, False, chance)])


def test_repeat_purchase_model_is_calibrated(spark, data_dir):
    scored = queries.repeat_purchase_model(spark, data_dir)
    expected = run_duckdb_query(data_dir, duckdb_sql.CUSTOMER_RETURNS)
    assert_same_rows(values(scored, *scored.columns[:3]), [row[:3] for row in expected])
    customers = scored.toPandas()
    assert customers.repeat_probability.between(0, 1).all()
    labeled = customers.dropna()
    labels = labeled.came_back.astype(bool)
    segment = labeled.customer_key.map({row[0]: row[3] for row in expected})
    baseline = log_loss(labels, labels.groupby(segment).transform("mean"))
    assert labeled.repeat_probability.mean() == pytest.approx(labels.mean(), abs=0.005)
    assert log_loss(labels, labeled.repeat_probability) <= baseline


def test_repeat_purchase_label_requires_full_year_of_observation(spark, tmp_path):
    day_offsets = {
        "on time": [0, 365],
        "late": [0, 0, 366],
        "just known": [1],
        "too new": [2, 3],
    }
    lines = [
        line(
            0,
            customer_id=name,
            segment=name,
            order_date=date(2022, 1, 1) + timedelta(offset),
        )
        for name in day_offsets
        for offset in day_offsets[name]
    ]
    first_purchases = repeat_purchase.get_first_purchases(make_star(spark, lines))
    actual = dict(values(first_purchases, "segment", "came_back"))
    assert actual == {
        "on time": True,
        "late": False,
        "just known": False,
        "too new": None,
    }
    unscored = repeat_purchase.train_and_score_customers(
        make_star(spark, lines[-2:]), str(tmp_path)
    )
    assert values(unscored, "repeat_probability") == [None]


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    sales = {
        row[:2]: row[2] for row in run_duckdb_query(data_dir, duckdb_sql.MONTHLY_SALES)
    }
    rows = queries.monthly_sales_forecast(spark, data_dir).collect()
    backtest = [row for row in rows if row.kind == "backtest"]
    sub_categories = {name for name, _ in sales}
    assert (
        len({row[:2] for row in rows}) == 2 * len(backtest) == 24 * len(sub_categories)
    )
    assert max(row.year_month for row in backtest) == max(month for _, month in sales)
    error = naive_error = 0
    for name, month, _, actual, predicted in backtest:
        assert actual == sales.get((name, month), 0)
        error += abs(float(actual) - predicted)
        naive_error += abs(
            actual - sales.get((name, month.replace(year=month.year - 1)), 0)
        )
    assert error < naive_error


def make_monthly_lines(amounts, **overrides):
    return [
        line(
            n,
            order_date=date(2020 + n // 12, n % 12 + 1, 5),
            sales=f"{amount:.4f}",
            **overrides,
        )
        for n, amount in enumerate(amounts)
        if amount is not None
    ]


def test_forecast_fits_trend_and_seasonality_without_backtest_leakage(spark):
    true_sales = [1000 * 1.01**n * (1.8 if n % 12 > 9 else 1) for n in range(60)]
    history = [*true_sales[:13], None, *true_sales[14:48]]
    result = forecast.forecast_sales(
        make_star(spark, make_monthly_lines(history))
    ).orderBy("year_month")
    assert values(result, "forecast_sales") == pytest.approx(true_sales[36:], rel=1e-4)
    assert values(result, "actual_sales")[12:] == [None] * 12
    perturbed = forecast.forecast_sales(
        make_star(spark, make_monthly_lines([*history[:36], *[1] * 12]))
    )
    backtest = perturbed.where("kind = 'backtest'").orderBy("year_month")
    assert values(backtest, "forecast_sales") == pytest.approx(
        true_sales[36:48], rel=1e-4
    )


def test_forecasts_are_finite_for_short_zero_and_negative_histories(spark):
    series = {
        "new": [None, None, 5],
        "free": [0, 0, 0],
        "credits": [-5, 5],
        "only credit": [-9],
    }
    lines = [
        row
        for name in series
        for row in make_monthly_lines(series[name], sub_category=name)
    ]
    predictions = values(
        forecast.forecast_sales(make_star(spark, lines)), "forecast_sales"
    )
    assert len(predictions) == 4 * 24 and np.isfinite(predictions).all()
    assert forecast.forecast_sales(make_star(spark, [])).isEmpty()
