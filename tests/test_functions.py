"""Tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, sort_array

from tallymark.functions import dates, numbers, sets, text
from tests.helpers import make_df


def evaluate(spark, column_fn, values, value_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parse_decimal_accepts_only_plain_decimals(spark):
    assert evaluate(spark, numbers.parse_decimal, ["90", "-1", "007.50"]) == [
        90,
        -1,
        7.5,
    ]
    invalid_values = ["", "NaN", "1e2", "5.", ".5", "+3", " 3", "3d", "3\n", None]
    assert evaluate(spark, numbers.parse_decimal, invalid_values) == [None] * len(
        invalid_values
    )


def test_ratios_are_rounded_half_up(spark):
    ratios = evaluate(
        spark, lambda n: numbers.rounded_ratio(n, lit(640)), [41, 0, 640], "int"
    )
    assert ratios == [0.064063, 0.0, 1.0]


def test_decimal_text_uses_shortest_plain_notation(spark):
    values = [0.0, 2.5, 1 / 3, 0.0005, 1e-7, 12345678.0, 1e10, None]
    assert evaluate(spark, numbers.decimal_text, values, "double") == [
        "0.0",
        "2.5",
        "0.3333333333333333",
        "0.0005",
        "0.0000001",
        "12345678.0",
        "10000000000.0",
        None,
    ]


def test_decimal_text_preserves_precision(spark):
    values = [1 / 3**power for power in range(60)]
    assert (
        list(map(float, evaluate(spark, numbers.decimal_text, values, "double")))
        == values
    )


@pytest.mark.parametrize("k", [1, 2, 3])
def test_shingles_are_code_point_ngrams(spark, k):
    texts = ["", "a", "aaa", "a\U0001f3c6\U0001f3c6b", "e\u0301 \n\t"]
    expected = [
        sorted(sample[i : i + k] for i in range(len(sample) - k + 1))
        for sample in texts
    ]
    assert (
        evaluate(spark, lambda value: sort_array(text.shingles(value, k)), texts)
        == expected
    )


def test_words_and_fields_use_different_delimiters(spark):
    lines = [" a  b\tc\u00a0d "]
    assert evaluate(spark, text.words, lines) == [["a", "b\tc\u00a0d"]]
    assert evaluate(spark, text.fields, lines) == [["a", "b", "c\u00a0d"]]


def test_timestamp_in_dst_gap_preserves_hour(spark):
    texts = ["2024-03-10 02:30:15", "10/03/2024, 02:59:59"]
    hours = evaluate(
        spark, lambda value: dates.hour_start(dates.parse_time(value)), texts
    )
    assert hours == [datetime(2024, 3, 10, 2)] * 2


def test_prefix_length_allows_for_float_error_and_rounding(spark):
    assert evaluate(spark, lambda n: sets.prefix_length(n, 0.55), [100, 1], "int") == [
        46,
        1,
    ]
    assert evaluate(spark, lambda n: sets.prefix_length(n, 0.666667), [3], "int") == [2]


def test_set_digest_distinguishes_sets_with_same_concatenation(spark):
    token_sets = [["a", "b"], ["a,b"], ["a b"], ["ab"], ['a","b'], [""], []]
    digests = evaluate(spark, sets.set_digest, token_sets, "array<string>")
    assert len(set(map(bytes, digests))) == len(token_sets)
