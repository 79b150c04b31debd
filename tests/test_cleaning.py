from __future__ import annotations

import math
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from tests.support import assert_rank_within_tolerance, assert_same_rows, frame, values
from tillstar.cleaning import features, missing, narrowing, outliers, profiling, queries
from tillstar.cleaning.date_texts import parse_dates
from tillstar.cleaning.orders import clean_orders
from tillstar.schema import BIGINT, DOUBLE, TEXT, struct_of
from tillstar.session import setting, create_small_dataframe


def numbers(spark, **columns):
    schema = struct_of(**dict.fromkeys(columns, DOUBLE))
    return create_small_dataframe(spark, zip(*columns.values(), strict=True), schema)


def test_fill_missing_skips_absent_columns_and_drops_index_columns(spark):
    df = numbers(
        spark,
        **{"Unnamed: 0": [0, 1], "zip.code": [math.nan, 7], "x": [math.nan, None]},
    )
    filled = missing.fill_missing(df, {"zip.code": 5401, "absent": 0})
    assert filled.columns == ["zip.code", "x"]
    assert_same_rows(filled.collect(), [(5401.0, None), (7.0, None)])


def test_cleaning_leaves_clean_table_unchanged(spark):
    df = create_small_dataframe(spark, [("a",)], struct_of(note=TEXT))
    cleaned = narrowing.downcast_numeric_columns(
        outliers.cap_outliers(missing.fill_missing(df), ["absent"])
    )
    assert cleaned.collect() == df.collect()


def test_blank_strings_are_not_counted_as_missing(spark):
    df = create_small_dataframe(
        spark, [("", math.nan), (" ", 1), (None, None)], struct_of(t=TEXT, x=DOUBLE)
    )
    expected = [("t", 1, "string", 3, 2, 1), ("x", 2, "double", 3, 2, 2)]
    assert_same_rows(profiling.profile(df).collect(), expected)


@pytest.mark.parametrize(
    ("method", "factor", "expected"),
    [
        ("cap", 1.5, [1, 2, 3, 4, 7, None, None]),
        ("cap", 0.25, [1.5, 2, 3, 4, 4.5, None, None]),
        ("remove", 1.5, [1, 2, 3, 4]),
        ("remove", 0, [2, 3, 4]),
    ],
)
def test_outlier_methods(spark, method, factor, expected):
    df = numbers(spark, x=[1, 2, 3, 4, 100, None, math.nan])
    assert (
        values(outliers.treat_outliers(df, ["absent", "x"], factor, method), "x")
        == expected
    )


def test_unknown_outlier_method_raises(spark):
    with pytest.raises(ValueError, match="winsorize"):
        outliers.treat_outliers(numbers(spark, x=[1]), ["x"], method="winsorize")


def test_outlier_removal_depends_on_column_order(spark):
    df = numbers(spark, a=[1, 2, 3, 4, 5, 100], b=[1, 2, 3, 4, 8, 100])
    assert [outliers.remove_outliers(df, order).count() for order in ("ab", "ba")] == [
        4,
        5,
    ]


def test_all_missing_column_has_no_iqr_fences(spark):
    df = numbers(spark, x=[None, math.nan], y=[1, 2])
    assert values(outliers.cap_outliers(df, ["x"]), "x") == [None, None]
    assert outliers.remove_outliers(df, ["x", "y"]).count() == 0
    report = outliers.cap_approximately(df, ["x"]).report
    assert_same_rows(report.collect(), [("x", 0, None, None, None, None, 0, 0)])
    log = outliers.remove_until_stable(df, ["y", "x"]).report
    assert_same_rows(
        log.collect(), [(1, 2, 0, 0.5, 2.5, None, None), (2, 0, 0, *[None] * 4)]
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_iterative_outlier_removal_matches_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    remaining = pd.read_parquet(f"{data_dir}/order_sheet.parquet")
    expected = []
    while not expected or expected[-1][1] != expected[-1][2]:
        count_before, fences = len(remaining), []
        for name in ("sales", "profit"):
            q1, q3 = remaining[name].quantile([0.25, 0.75])
            fences += [q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)]
            remaining = remaining[
                remaining[name].between(fences[-2] - 1e-9, fences[-1] + 1e-9)
            ]
        expected.append((len(expected) + 1, count_before, len(remaining), *fences))
    sheet = spark.read.parquet(f"{data_dir}/order_sheet.parquet")
    trimmed = outliers.remove_until_stable(sheet, ["sales", "profit"])
    assert_same_rows(trimmed.report.collect(), expected)
    assert sorted(values(trimmed.rows, "unnamed_0")) == sorted(remaining["unnamed_0"])


def test_approximate_fences_are_within_tolerance_and_counts_are_exact(spark, data_dir):
    sheet = pd.read_parquet(f"{data_dir}/order_sheet.parquet")
    report = queries.approx_outliers_cap(spark, data_dir).collect()
    assert [row.column_name for row in report] == ["sales", "profit"]
    for row in report:
        column = sheet[row.column_name].dropna()
        assert_rank_within_tolerance(column, {0.25: row.q1, 0.75: row.q3})
        assert (row.lower_fence, row.upper_fence) == outliers.Fences.around(
            row.q1, row.q3, 1.5
        )
        assert row.value_count == len(column)
        assert row.num_raised == (column < row.lower_fence).sum()
        assert row.num_lowered == (column > row.upper_fence).sum()


def test_equal_sales_share_a_tier(spark):
    tiers = features.with_sales_tiers(
        numbers(spark, sales=[1, 2, 2, 2, 3, 3, 3, 4, None])
    )
    assert values(tiers, "sales_category") == ["Low"] * 4 + ["Medium"] * 3 + [
        "High",
        None,
    ]
    assert set(values(tiers, "low_cut", "high_cut")) == {(2, 3)}


@pytest.mark.parametrize(
    "step", [features.with_sales_tiers, features.with_features, clean_orders]
)
def test_equal_tier_thresholds_raise(spark, step):
    with pytest.raises(ValueError, match="both cuts are 5.0"):
        step(frame(spark, "order_sheet", [{"sales": 5.0}] * 4))


def test_clean_orders_handles_null_amounts(spark):
    cleaned = clean_orders(frame(spark, "order_sheet", [{"unnamed_0": 0}]))
    actual = values(cleaned, "postal_code", "sales", "profit_margin", "sales_category")
    assert actual == [(5401, None, 0, None)]


def test_shipping_duration_counts_whole_days_regardless_of_time_zone(spark):
    order_ts = datetime(2024, 3, 9, 23)
    expected_by_ship_ts = {
        datetime(2024, 3, 10, 1): 0,
        datetime(2024, 3, 10, 23): 1,
        datetime(2024, 3, 9, 22, 59, 59, 999_999): -1,
        datetime(2024, 3, 8, 23): -1,
        None: None,
    }
    rows = [
        {"order_date": order_ts, "ship_date": ship_ts}
        for ship_ts in expected_by_ship_ts
    ]
    sheet = frame(spark, "order_sheet", rows)
    with setting(spark, "spark.sql.session.timeZone", "America/New_York"):
        actual = values(features.with_line_features(sheet), "shipping_duration")
    assert actual == list(expected_by_ship_ts.values())


def test_undefined_margin_defaults_to_zero(spark):
    amounts = [(5, 0), (0, 0), (None, 10), (1, math.nan), (1e300, 1e-300), (1, -4)]
    sheet = frame(spark, "order_sheet", [{"profit": p, "sales": s} for p, s in amounts])
    assert values(features.with_line_features(sheet), "profit_margin") == [
        0,
        0,
        0,
        0,
        0,
        -0.25,
    ]


def features_from_date_strings(spark, pairs, date_format=None):
    df = create_small_dataframe(
        spark, pairs, struct_of(placed=TEXT, sent=TEXT)
    ).withColumn("x", lit(1))
    return features.with_line_features(df, "placed", "sent", "x", "x", date_format)


def test_date_strings_are_parsed(spark):
    result = features_from_date_strings(
        spark, [("1/8/2016 10:30", "2016-01-11"), ("2016/12/31", " ")]
    )
    assert values(result, "placed", "shipping_duration", "year_month") == [
        (datetime(2016, 1, 8, 10, 30), 2, date(2016, 1, 1)),
        (datetime(2016, 12, 31), None, date(2016, 12, 1)),
    ]
    day_first = features_from_date_strings(
        spark, [("08.01.2016", "01.02.2016")], "dd.MM.yyyy"
    )
    assert values(day_first, "shipping_duration") == [24]


@pytest.mark.parametrize("text", ["2/30/2016", "45000", "1234"])
def test_unparseable_date_raises(spark, text):
    with pytest.raises(SparkRuntimeException, match=f"sent .* not a date: {text}"):
        features_from_date_strings(spark, [("1/8/2016", text)]).collect()


def test_parses_common_date_formats_and_counts_invalid_values(spark):
    valid = {
        "20240115": datetime(2024, 1, 15),
        "1/15/2024 3:00 PM": datetime(2024, 1, 15, 15),
        "1/15/2024 12:00 AM": datetime(2024, 1, 15),
        "2024-01-15 12:30:05pm": datetime(2024, 1, 15, 12, 30, 5),
        " 2024-1-5T23:59:59.5Z ": datetime(2024, 1, 5, 23, 59, 59, 500_000),
        " ": None,
        None: None,
    }
    invalid = [
        "45296",
        "2024",
        "2024-01",
        "202401150",
        "4/31/2024",
        "0000-01-01",
        "1/15/24",
    ]
    invalid += ["1/15/2024 13:00 PM", "1/15/2024 0:00 AM", "2024-01-15 24:00", "today"]
    df = create_small_dataframe(spark, zip([*valid, *invalid]), struct_of(day=TEXT))
    expected = [(timestamp, 0) for timestamp in valid.values()] + [(None, 1)] * len(
        invalid
    )
    assert values(parse_dates(df, {"day": "day"}), "day", "num_unreadable") == expected
    explicit_format_df = parse_dates(df, {"day": "moment"}, "yyyyddMM").dropna(
        subset="moment"
    )
    assert explicit_format_df.isEmpty()
    with pytest.raises(SparkRuntimeException, match="Column day"):
        parse_dates(df, {"day": "moment"}, strict=True).collect()


def test_downcast_respects_type_boundaries(spark):
    cases = [
        (BIGINT, 127, "tinyint"),
        (BIGINT, -128, "tinyint"),
        (BIGINT, 128, "smallint"),
        (BIGINT, -32769, "int"),
        (BIGINT, 2**31, "bigint"),
        (BIGINT, None, "tinyint"),
        (DOUBLE, 0.1, "float"),
        (DOUBLE, 16_777_217.0, "double"),
        (DOUBLE, 1e300, "double"),
        (DOUBLE, math.nan, "float"),
    ]
    types, row, expected = zip(*cases, strict=True)
    df = create_small_dataframe(
        spark, [row], struct_of(**{f"c{n}": dtype for n, dtype in enumerate(types)})
    )
    downcast_df = narrowing.downcast_numeric_columns(df)
    assert tuple(dtype for _, dtype in downcast_df.dtypes) == expected
    assert tuple(downcast_df.first()) == pytest.approx(row, abs=0.0005, nan_ok=True)
