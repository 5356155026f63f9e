"""Test column expressions on fixed cases, and against plain Python on generated inputs."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from solemart.functions import dates, figures, numbers, text
from solemart.schemas import FRACTION, SIZE
from tests.support import make_df, parse_utc_timestamp, records, texts

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def apply(spark, column, values):
    """Evaluate a column expression with each value as ``x`` and map inputs to outputs."""
    df = make_df(spark, "x string", [(value,) for value in values]).select(
        "x", column.alias("y")
    )
    return {row["x"]: row["y"] for row in records(df)}


def to_decimals(cases):
    return {
        key: None if value is None else Decimal(value) for key, value in cases.items()
    }


def test_normalize_search_term(spark):
    cases = {
        "Gale-Boost-350-V2-Zebra": "Gale Boost 350 V2 Zebra",
        "-Air--Max  90-": "Air Max 90",
        "\tÉcru\xa0\u2003Trail\u3000": "Écru Trail",
        "en–dash stays": "en–dash stays",
        " - ": "",
        None: None,
    }
    assert apply(spark, text.normalize_search_term("x"), cases) == cases
    assert (
        apply(spark, text.normalize_search_term(text.normalize_search_term("x")), cases)
        == cases
    )


def test_trim_and_normalize_match_python_strip(spark):
    padded = [
        f"{chr(code)}a{chr(code)}" for code in range(1, 0x3100) if chr(code) != "-"
    ]
    expected = {value: value.strip() for value in padded}
    assert apply(spark, text.trim_whitespace("x"), padded) == expected
    assert apply(spark, text.normalize_search_term("x"), padded) == expected


def test_slugify(spark):
    cases = {
        "Air Max 90!": "air-max-90",
        "!!!": "untitled",
        "Añil 藍": "a-il",
        "": "untitled",
    }
    assert apply(spark, text.slugify("x"), cases) == cases


def test_extract_size_from_title(spark):
    cases = {
        "Dune Low Panda US 10.5 New": "10.5",
        "Ridge 1 US 10.5": None,
        "Ridge 4 size 10": "4",
        "Gale 410 V3 Size9.5": "9.5",
        "Lot of 99 laces": None,
        "9.5W": "9",
        "sz9.5": "5",
        "oversize9 12": "12",
        "é9 藍9 𠀀9 _9 18": "18",
        "🔥3": "3",
        "18.5": None,
        "no number": None,
        None: None,
    }
    assert apply(spark, text.extract_size_from_title("x"), cases) == to_decimals(cases)


def test_parse_money_and_status(spark):
    cases = {
        "$1,097.00": ("1097", "ok"),
        "-50": ("50", "ok"),
        "1.240,00": ("1.24", "ok"),
        ".005": ("0.01", "ok"),
        "7.": ("7", "ok"),
        "0" * 60: ("0", "ok"),
        "99999999.994": ("99999999.99", "ok"),
        "99999999.995": (None, "overflow"),
        "9" * 60: (None, "overflow"),
        "1.2.3": (None, "malformed"),
        ".": (None, "malformed"),
        "n/a": (None, "blank"),
        "٣": (None, "blank"),
        None: (None, "blank"),
    }
    df = make_df(spark, "x string", [(case,) for case in cases])
    parsed_df = df.withColumn("price", numbers.parse_money("x"))
    actual = parsed_df.withColumn(
        "status", numbers.money_status("x", "price")
    ).collect()
    expected = {
        x: (price and Decimal(price), status) for x, (price, status) in cases.items()
    }
    assert {x: (price, status) for x, price, status in actual} == expected


def test_parse_decimal(spark):
    cases = {
        "9.55": "9.6",
        "\xa0-9.55 ": "-9.6",
        "+.5": "0.5",
        "1E1": "10",
        "0e99": "0",
        "1e-999999999": "0",
        "1e999999999": None,
        "999.95": None,
        "10D": None,
        "9,5": None,
        "NaN": None,
        "": None,
    }
    assert apply(spark, numbers.parse_decimal("x", SIZE), cases) == to_decimals(cases)


def test_parse_integer(spark):
    cases = {
        "-3": -3,
        "3.0": 3,
        "1.0E7": 10**7,
        "1e999": None,
        "3d": None,
        "3.5": None,
        "2147483648": None,
        "true": None,
    }
    assert apply(spark, numbers.parse_integer("x"), cases) == cases


def test_parse_export_date_and_detect_format(spark):
    cases = {
        "2017-09-01": (date(2017, 9, 1), "iso"),
        "\t1582-10-9\xa0": (date(1582, 10, 9), "iso"),
        "9/1/2017": (date(2017, 9, 1), "us_long"),
        "3/4/68 ": (date(2068, 3, 4), "us_short"),
        "3/4/69": (date(1969, 3, 4), "us_short"),
        "2/29/00": (date(2000, 2, 29), "us_short"),
        "2/29/1900": (None, "invalid"),
        "0000-01-01": (None, "invalid"),
        "1/1/017": (None, "invalid"),
        "2017-09-01 10:00:00": (None, "invalid"),
        "2017-09": (None, "invalid"),
        "\u2003": (None, "blank"),
        None: (None, "blank"),
    }
    df = make_df(spark, "x string", [(case,) for case in cases])
    parsed_df = df.withColumn("day", dates.parse_export_date("x"))
    actual = parsed_df.withColumn(
        "format", dates.export_date_format("x", "day")
    ).collect()
    assert {x: (day, date_format) for x, day, date_format in actual} == cases


@few_examples
@given(
    st.lists(
        st.from_regex(r"[0-2]{1,4}([-/])[0-2]{1,2}\1[0-9]{1,4}", fullmatch=True),
        min_size=50,
    )
)
def test_parse_export_date_matches_strptime(spark, values):
    def parse_date(value):
        short_year = re.search(r"/\d\d$", value)
        date_format = (
            "%Y-%m-%d" if "-" in value else "%m/%d/%y" if short_year else "%m/%d/%Y"
        )
        try:
            return datetime.strptime(value, date_format).date()
        except ValueError:
            return None

    assert apply(spark, dates.parse_export_date("x"), values) == {
        x: parse_date(x) for x in values
    }


def test_parse_iso_instant_defaults_to_utc(spark):
    cases = {
        "2024-12-03T19:53:02": parse_utc_timestamp("2024-12-03T19:53:02"),
        "2024-12-03 19:53:02.25Z": parse_utc_timestamp("2024-12-03T19:53:02.250"),
        "2024-12-03T19:53:02-0330": parse_utc_timestamp("2024-12-03T23:23:02"),
        "2024-12-03T19:53+01:00": parse_utc_timestamp("2024-12-03T18:53:00"),
        "2024-12-03T19:53": parse_utc_timestamp("2024-12-03T19:53:00"),
        "2024-12-03": parse_utc_timestamp("2024-12-03T00:00:00"),
        "2024-12-03T25:00:00": None,
        "1733255582": None,
        "today": None,
    }
    assert apply(spark, dates.parse_iso_instant("x"), cases) == cases


def test_utc_date_ignores_session_time_zone(spark):
    cases = {
        "2024-03-31T23:59:59.999999Z": date(2024, 3, 31),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    assert apply(spark, dates.utc_date("timestamp(x)"), cases) == cases


cents = st.one_of(st.integers(1, 40_000), st.integers(1, 9_999_999_999))


@few_examples
@given(st.lists(st.tuples(cents, cents), min_size=100))
def test_relative_change_is_exact(spark, pairs):
    rounding_cases = [(price, 16_000) for price in range(15_900, 16_100)]
    prices = [
        (Decimal(a) / 100, Decimal(b) / 100)
        for a, b in [*pairs, *rounding_cases, (9_999_999_999, 1)]
    ]
    df = make_df(spark, "price decimal(10,2), base decimal(10,2)", prices)
    for price, base, change in df.select(
        "*", figures.relative_change("price", "base")
    ).collect():
        assert change == ((price - base) / base).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )


def test_mean_avoids_double_rounding(spark):
    df = spark.range(20_001).select(
        F.expr("IF(id < 10000, 0.0001, 0)").cast(FRACTION).alias("x")
    )
    assert texts(df.agg(figures.mean("x").cast(FRACTION))) == [("0.0000",)]
