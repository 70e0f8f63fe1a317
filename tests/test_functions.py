import math
import re
from datetime import datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows
from tillhouse.functions import cleaning, measures, parsing, times


def apply_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in df.select(function(col("value"))).collect()]


def timestamp_lit(text):
    return lit(text).cast("timestamp_ntz")


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            parsing.to_long,
            {
                " 12\t": 12,
                "+7": 7,
                "007": 7,
                "-0": 0,
                str(2**63 - 1): 2**63 - 1,
                "0" * 30 + "1": 1,
            },
        ),
        (
            parsing.to_long,
            dict.fromkeys(
                ["12.0", "1e3", "", " ", "X9", "1_0", "٧", "7\x00", str(2**63), None]
            ),
        ),
        (parsing.to_double, {"3": 3.0, ".5": 0.5, "4.": 4.0, " -1.2E+1\n": -12.0}),
        (
            parsing.to_double,
            dict.fromkeys(
                ["1,5", "1d", "0x1p3", "inf", "NaN", ".", "1e", "1.2.3", "2 pcs"]
            ),
        ),
        (parsing.to_time, {"2024-02-29": datetime(2024, 2, 29)}),
        (parsing.to_time, {" 1970-01-01 00:00:01 ": datetime(1970, 1, 1, 0, 0, 1)}),
        (
            parsing.to_time,
            dict.fromkeys(
                [
                    "2023-02-29",
                    "2024",
                    "2024-01-01 24:00:00",
                    "0000-01-01",
                    "31/01/2024",
                ]
            ),
        ),
        (cleaning.nan_to_null, {math.nan: None, math.inf: math.inf, 0.0: 0.0}),
        (cleaning.null_if_zero, {-0.0: None, -1.0: -1.0}),
        (cleaning.null_if_empty, {"": None, " ": " ", "N/A": "N/A"}),
        (cleaning.null_if_placeholder, {"": None, "N/A": None, "n/a": "n/a"}),
        (
            lambda text: cleaning.exceeds_max_length(text, 1),
            {"F ": False, " F": True, "F\t": True, "😀": False, None: False},
        ),
        (
            lambda text: cleaning.trim_excess_padding(text, 1),
            {"F  ": "F", "  ": " ", "": "", "Male ": "Male "},
        ),
        (
            measures.finite_or_zero,
            {math.nan: 0.0, -math.inf: 0.0, None: 0.0, -2.0: -2.0},
        ),
        (
            measures.is_positive,
            {math.nan: False, math.inf: False, 0.0: False, 0.1: True},
        ),
        (measures.round_money, {0.00005: 0.0001, -0.00005: -0.0001, 0.1 + 0.2: 0.3}),
    ],
)
def test_column_function_returns_expected_values(spark, function, cases):
    assert apply_column_function(spark, function, cases) == list(cases.values())


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789+-. \t\n\x0b\x1ce_", max_size=21), min_size=30))
def test_to_long_parses_only_well_formed_integers(spark, texts):
    def reference_to_long(text):
        well_formed = re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
        return int(text) if well_formed and -(2**63) <= int(text) < 2**63 else None

    assert apply_column_function(spark, parsing.to_long, texts) == [
        reference_to_long(text) for text in texts
    ]


def test_missing_to_null_requires_exact_marker_match(spark):
    non_markers = [" ", "none", "N/A "]
    cleaned = apply_column_function(
        spark,
        lambda _: parsing.missing_to_null("value")["value"],
        [*non_markers, *parsing.MISSING_MARKERS],
    )
    assert cleaned == non_markers + [None] * len(parsing.MISSING_MARKERS)


def test_division_by_zero_returns_infinity_or_nan(spark):
    ratios = apply_column_function(
        spark, lambda value: measures.ratio(value, lit(0.0)), [3.0, -3.0, 0.0]
    )
    assert_same_rows([ratios], [(math.inf, -math.inf, math.nan)])


def test_timestamp_functions_ignore_daylight_saving(strained):
    in_dst_gap = timestamp_lit("2023-03-26 02:30:01.75")
    before_epoch = timestamp_lit("1969-12-31 23:59:59.25")
    result_df = strained.range(1).select(
        times.truncate_to_seconds(in_dst_gap),
        times.truncate_to_seconds(before_epoch),
        times.start_of_day(before_epoch),
        times.timestamp_or_default(
            timestamp_lit(None), datetime(2023, 3, 26, 2, 30, 0, 999)
        ),
        times.seconds_between(timestamp_lit("2023-03-26 01:30:00"), in_dst_gap),
    )
    assert list(result_df.first()) == [
        datetime(2023, 3, 26, 2, 30, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1969, 12, 31),
        datetime(2023, 3, 26, 2, 30),
        3601.75,
    ]
