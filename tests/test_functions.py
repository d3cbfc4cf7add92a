"""Test column expressions against fixed expected values and Python reference libraries."""

import csv
import io
import random
import re
from datetime import datetime
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, transform

from tallyhouse.functions import csv_text, numbers, text, times
from tallyhouse.sources.literals import create_small_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column expression over a list of values."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expression(col("x"))).collect()]

    return evaluate_expression


def test_round_half_even_matches_numpy(evaluate):
    amounts = (np.arange(1, 20_000) / 100 * 0.185).tolist() + [0.125, 1.015, -0.125]
    rounded = evaluate(lambda x: numbers.round_half_even(x, 2), amounts, "double")
    assert rounded == np.round(amounts, 2).tolist()
    assert rounded[-3:] == [0.12, 1.01, -0.12]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.12, 0.13], 0.13),
        ([-0.12, -0.13], -0.13),
        ([1.0, 1.01, None], 1.01),
        ([None], None),
    ],
)
def test_mean_rounds_half_away_from_zero(evaluate, values, expected):
    assert evaluate(lambda x: numbers.rounded_mean(x, 2), values, "double") == [
        expected
    ]


def test_percentage_supports_half_up_and_half_even_rounding(evaluate):
    def compute_percentages(denominator):
        return array(
            [
                numbers.percentage(lit(1), denominator, half_even)
                for half_even in (False, True)
            ]
        )

    assert evaluate(compute_percentages, [16, 3, 0], "int") == [
        [6.3, 6.2],
        [33.3, 33.3],
        [None, None],
    ]


def test_money_sums_avoid_float_error_and_preserve_fractional_cents(evaluate):
    assert evaluate(numbers.sum_money, [0.1] * 1000, "double") == [100.0]
    assert evaluate(numbers.sum_to_cent, [0.004] * 10, "double") == [0.04]


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(evaluate):
    invalid = [
        None,
        "",
        "pending",
        "2018-02-30 00:00:00",
        "2018-01-01 24:00:00",
        "2018-01-01 10:00:60",
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "2018-01-01",
        "2018-01-01T10:00:00",
        "2018-1-1 10:00:00",
        " 2018-01-01 10:00:00",
        "2018-01-01 10:00:00\n",
        "2018-01-01 10:00:00.5",
    ]
    parsed = evaluate(times.parse_time, ["2016-02-29 23:59:59", *invalid])
    assert parsed == [datetime(2016, 2, 29, 23, 59, 59), *[None] * len(invalid)]


def test_days_are_floored_and_ignore_daylight_saving(evaluate):
    # Daylight saving time began in the session time zone on the night after this timestamp.
    start = times.parse_time(lit("2017-10-14 12:00:00"))
    end_times = [
        "2017-10-14 10:00:00",
        "2017-10-15 11:59:59",
        "2017-10-15 12:00:00",
        None,
    ]
    days = evaluate(
        lambda end: times.whole_days_between(start, times.parse_time(end)), end_times
    )
    assert days == [-1, 0, 1, None]


def test_title_case_matches_python_str_title(evaluate):
    names = [
        "a-b_2x",
        "children's_TOYS",
        "ÉCLAIR_ção",
        " rain__gear\t\N{NO-BREAK SPACE}",
        "",
        "_",
    ]
    labels = evaluate(lambda name: text.strip(text.to_title_case(name)), names)
    assert labels == [name.replace("_", " ").title().strip() for name in names]


def test_only_plain_decimal_numbers_are_parsed(evaluate):
    cases = {
        "4": 4.0,
        "-.5": -0.5,
        "+2.e-1": 0.2,
        "0,19": None,
        "5d": None,
        "inf": None,
        "": None,
    }
    assert evaluate(text.parse_decimal, list(cases)) == list(cases.values())


def test_csv_parsing_matches_csv_module(evaluate):
    rng = random.Random(1)
    tokens = ["a", "é", " ", ",", '"', "\\", "\n", "\r\n", "\r", "🐌"]

    def make_field():
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    tables = [
        [[make_field() for _ in range(3)] for _ in range(rng.randrange(4))]
        for _ in range(300)
    ]
    tables.append([["x", '"long", ' * 50_000]])
    file_contents = []
    for rows in tables:
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n", "\n\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        csv.writer(buffer, lineterminator=line_terminator, quoting=quoting).writerows(
            rows
        )
        content = buffer.getvalue().removesuffix(
            rng.choice([line_terminator, "no such ending"])
        )
        file_contents.append(rng.choice(["", "\N{BYTE ORDER MARK}"]) + content)

    def parse_csv(content):
        return transform(
            csv_text.split_records(content),
            lambda record: transform(csv_text.split_fields(record), csv_text.unquote),
        )

    assert evaluate(parse_csv, file_contents) == tables


class RateSpanParser(HTMLParser):
    """Concatenate the stripped text nodes of the first span with class `rate`."""

    def __init__(self):
        super().__init__()
        self.depth, self.found, self.text = 0, False, ""

    def handle_starttag(self, tag, attrs):
        is_first_match = (
            not self.found and "rate" in (dict(attrs).get("class") or "").split()
        )
        if tag == "span" and (self.depth or is_first_match):
            self.depth, self.found = self.depth + 1, True

    def handle_endtag(self, tag):
        self.depth -= tag == "span" and self.depth > 0

    def handle_data(self, data):
        self.text += data.strip() if self.depth else ""
