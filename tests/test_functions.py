import random
import unicodedata
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tests.support import create_df, collect_tuples
from tillhouse.functions.calendar import day_type, half_year, season
from tillhouse.functions.money import MAX_LINE_AMOUNT, line_total, ratio
from tillhouse.functions.parsing import (
    calendar_day,
    clean_price,
    parse_csv_fields,
    whole_number,
)
from tillhouse.functions.scores import z_score
from tillhouse.functions.text import fold_name


def evaluate(spark, column_fn, values, data_type="STRING"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(collect_tuples(df.select("value", column_fn(F.col("value")))))


def exact_ratio(dividend, divisor):
    if dividend is None or not divisor:
        return None
    cents = 100 * Fraction(dividend) / Fraction(divisor)
    return Decimal(f"{int(cents + Fraction(1 if cents > 0 else -1, 2))}e-2")


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(1)
    cents = [
        (rng.randrange(-(10**22), 10**22), rng.randrange(-(10**digits), 10**digits))
        for digits in range(1, 24)
    ]
    for scale in 1, 10**7, 10**19:
        near_halfway = [
            (halves * scale + offset, 200 * scale)
            for halves in (1, 201)
            for offset in (-1, 0, 1)
        ]
        cents += [
            (a * sign_a, b * sign_b)
            for a, b in near_halfway
            for sign_a in (1, -1)
            for sign_b in (1, -1)
        ]
    cents += [(201 * scale + 1, 200 * scale + 1) for scale in (10**3, 10**9, 10**19)]
    pairs = [
        (Decimal(f"{a}e-2"), Decimal(f"{b}e-2"))
        for a, b in [*cents, (1, 0), (0, 1), (-8269000, 618243)]
    ]
    pairs += [(None, Decimal(1)), (Decimal(1), None)]
    ratios_df = create_df(spark, pairs, "a DECIMAL(38,2), b DECIMAL(38,2)").select(
        "a", "b", ratio(F.col("a"), F.col("b"))
    )
    assert collect_tuples(ratios_df) == [(a, b, exact_ratio(a, b)) for a, b in pairs]


def test_z_score_rounds_half_away_from_zero_and_handles_large_values(spark):
    expected = {2.374999999999999: "2.38", -2.374999999999999: "-2.38", 2.37499: "2.37"}
    expected[1459512714.6849] = "1459512714.68"
    scores = evaluate(
        spark, lambda value: z_score(value, F.lit(0.0), F.lit(1.0)), expected, "DOUBLE"
    )
    assert scores == {value: Decimal(score) for value, score in expected.items()}


def test_line_total_does_not_overflow_at_extreme_quantity_and_price(spark):
    df = create_df(
        spark,
        [(-(2**31), MAX_LINE_AMOUNT)],
        "quantity_ordered INT, product_price DECIMAL(10,2)",
    )
    assert collect_tuples(df.select(line_total())) == [(-(2**31) * MAX_LINE_AMOUNT,)]


def test_clean_price_parses_valid_prices_and_returns_null_otherwise(spark):
    valid = {
        "$12.345": "12.35",
        "4$": "4",
        " $ 4.2 ": "4.2",
        "-$2.505": "-2.51",
        "99999999.994": "99999999.99",
    }
    valid |= {"0" * 50 + "7": "7", "0.004" + "9" * 60: "0"}
    invalid = [
        "$1,200.00",
        "abc",
        "$",
        "",
        "1e2",
        "+4",
        ".5",
        "4\n",
        "99999999.995",
        "9" * 60,
        None,
    ]
    expected = {text: Decimal(price) for text, price in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, clean_price, expected) == expected


def test_integer_parsing_is_strict(spark):
    expected = {"007": 7, "-0": 0, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        [str(2**63), "+7", " 7", "7\n", "1.5", "7L", "٣", "-", ""]
    )
    assert evaluate(spark, whole_number, expected) == expected


def parse_strict_csv(text):
    """Parse a line into RFC 4180 fields, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in text:
        if character == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    return None if state == "quoted" else tuple(field or None for field in fields)


def test_parse_csv_fields_matches_strict_parser_on_random_lines(spark):
    rng = random.Random(6)
    alphabet = [
        '"',
        '"',
        '"',
        ",",
        "a",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "\r",
        "\0",
        "\ufeff",
        "\uffff",
        "\u2028",
        "😀",
    ]

    def make_field():
        text = "".join(rng.choices(alphabet, k=rng.randrange(4)))
        return '"' + text.replace('"', '""') + '"' if rng.random() < 0.6 else text

    # Synthetic lines, many of them intentionally malformed.
    lines = {f"{make_field()},{make_field()}" for _ in range(20_000)} | {
        '"' * 6000 + ",",
        '"' * 5999 + ",",
    }
    parsed = evaluate(spark, lambda text: parse_csv_fields(text, 2), lines)
    expected = {
        text: parse_strict_csv(text) if len(parse_strict_csv(text) or ()) == 2 else None
        for text in lines
    }
    assert (
        sorted((text for text in lines if parsed[text] != expected[text]), key=len)
        == []
    )


def test_date_parsing_rejects_invalid_dates(spark):
    expected = {
        "2020-02-29": date(2020, 2, 29),
        "2019-01-05 23:59:59": date(2019, 1, 5),
    }
    expected |= dict.fromkeys(
        [
            "2019-02-29",
            "2019-1-5",
            "2019-01-05 24:00:00",
            "2019-01-05 ",
            "0000-01-01",
            "2019",
        ]
    )
    assert evaluate(spark, calendar_day, expected) == expected


def test_calendar_periods_cover_full_year(spark):
    days = [date(2020, 1, 1) + timedelta(offset) for offset in range(366)]
    periods = evaluate(
        spark,
        lambda day: F.array(day_type(day), half_year(day), season(day)),
        days,
        "DATE",
    )
    for day in days:
        assert periods[day] == (
            "Weekend" if day.isoweekday() > 5 else "Weekday",
            "H1" if day < date(2020, 7, 1) else "H2",
            ["Winter", "Spring", "Summer", "Fall"][day.month % 12 // 3],
        )


def test_name_normalization_matches_unicodedata(spark):
    def normalize_name(name):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", name)
            if unicodedata.category(c) != "Mn"
        )
        return " ".join(filter(None, unaccented.lower().split(" ")))

    names = [
        "Café",
        "Cafe\u0301",
        "  A   b ",
        "İstanbul",
        "ΟΔΟΣ",
        "Straße",
        "Øl",
        "한글",
        "का",
        "a\tb",
        "a \u0301 b",
        "",
    ]
    assert evaluate(spark, fold_name, [*names, None]) == {
        name: normalize_name(name) for name in names
    } | {None: None}
