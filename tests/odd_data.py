"""Small synthetic source tables with deliberately invalid data. Only their key constraints are guaranteed to hold."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

MAX_ID = 2**63 - 1
PRODUCT_IDS = [*range(1, 19), 0, -5, 2**40, MAX_ID]
CUSTOMER_IDS = [*range(58, 80), 0, -64, -MAX_ID - 1, MAX_ID]
NAMES = [
    "Café",
    "Cafe\u0301",
    " cafe  ",
    "CAFE",
    "Tea",
    "Tea ",
    "Green  Tea",
    "green tea",
    "茶",
    "😀",
    "￮",
    "",
    None,
]
LONG_NAMES = ["é" * 100, "😀" * 101]
PRICES = [
    "0.00",
    "0.01",
    "-2.50",
    "3.33",
    "4.20",
    "4.20",
    "19.99",
    "250.00",
    "99999.99",
    None,
]
PRICE_TEXTS = [
    "$4.20",
    "5.10$",
    "$ 6 ",
    "$4.205",
    "-$2.505",
    "0",
    "007.5",
    "$9.99",
    "12",
    "$99999.994",
]
BAD_PRICE_TEXTS = [
    "$1,349.00",
    "call us",
    "$",
    "",
    "99999999.995",
    "1e2",
    ".5",
    "4.",
    "+4",
    "4\t",
    None,
]
QUANTITIES = [1, 1, 1, 1, 1, 2, 2, 3, 5, 40, 0, -1, -3]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    lines = _generate_order_lines(rng)
    return {
        "order_lines": lines,
        "transaction_feed": _generate_feed(rng, lines),
        "product_master": [
            _random_product(rng, key, _to_decimal(rng.choice(PRICES)))
            for key in PRODUCT_IDS
        ],
        "product_staging": _generate_staged_changes(rng),
        "customer_master": [
            (
                key,
                rng.choice(NAMES + LONG_NAMES),
                rng.choice(["Female", "Male", "male ", "", "x" * 11, None]),
            )
            for key in CUSTOMER_IDS
        ],
        "transaction_csv": _distribute_lines_to_files(
            rng, _generate_transaction_csv_lines(rng)
        ),
        "product_csv": _distribute_lines_to_files(
            rng, _generate_product_csv_lines(rng)
        ),
        "customer_csv": _distribute_lines_to_files(
            rng, _generate_customer_csv_lines(rng)
        ),
    }


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


def _value_or_outlier(rng: random.Random, value: object, *outliers: object) -> object:
    return value if rng.random() < 0.94 else rng.choice(outliers or [None])


def _random_date(rng: random.Random) -> date:
    """Return a random date from late 2018 through 2020, leaving some quarters with no data."""
    start_date = rng.choice(
        [
            date(2018, 12, 20),
            date(2019, 6, 20),
            date(2020, 2, 20),
            date(2020, 9, 1),
            date(2020, 12, 1),
        ]
    )
    return start_date + timedelta(rng.randrange(30))


def _random_product(rng: random.Random, key: int | None, price: object) -> tuple:
    names = NAMES + LONG_NAMES + ["All Stores", "All Products"]
    supplier_id = _value_or_outlier(rng, rng.randrange(-3, 60))
    store_id = rng.choice([1, 1, 1, 2, 3, -4, None])
    supplier_name = (
        rng.choice(names) if rng.random() < 0.2 else f"Firm {rng.randrange(200)}"
    )
    return (
        key,
        rng.choice(names),
        price,
        supplier_name,
        store_id,
        rng.choice(names),
        supplier_id,
    )


def _random_order_line(
    rng: random.Random,
    order_id: int,
    line_no: int,
    order_date: date,
    customer_id: int | None,
) -> tuple:
    product_id = _value_or_outlier(
        rng, rng.choice(PRODUCT_IDS + [1, 2, 3] * 8), None, 900, 901
    )
    order_date = _value_or_outlier(rng, order_date, None, order_date + timedelta(40))
    return (
        order_id,
        order_date,
        product_id,
        _value_or_outlier(rng, rng.choice(QUANTITIES)),
        customer_id,
        _value_or_outlier(rng, 5, 6),
        line_no,
    )


def _random_customer_id(rng: random.Random) -> int | None:
    return _value_or_outlier(rng, rng.choice(CUSTOMER_IDS + [60] * 12), None, 5000)


def _generate_order_lines(rng: random.Random) -> list[tuple]:
    lines = []
    for order_id in [*range(-20, 400), -MAX_ID - 1, MAX_ID]:
        order_date, customer_id = _random_date(rng), _random_customer_id(rng)
        line_numbers = _value_or_outlier(
            rng, range(1, rng.randrange(2, 8)), [-1, 0, 2**31 - 1], [2, 70]
        )
        lines += [
            _random_order_line(rng, order_id, line_no, order_date, customer_id)
            for line_no in line_numbers
        ]
    large_order_lines = [
        (1000, date(2019, 7, 1), line_no % 540, 1, 61, 5, line_no)
        for line_no in range(1, 560)
    ]
    extreme_quantity_lines = [
        (1001, date(2019, 1, 5), 7, 2**31 - 1, 62, 5, 1),
        (1001, date(2019, 1, 6), 8, -(2**31), 62, 5, 2),
    ]
    lines += large_order_lines + extreme_quantity_lines
    rng.shuffle(lines)
    return lines


def _generate_feed(rng: random.Random, booked_lines: list[tuple]) -> list[tuple]:
    rows = []
    for position in range(600):
        order_id = rng.randrange(2000, 2080)
        key = _value_or_outlier(
            rng,
            (order_id, rng.randrange(1, 6)),
            (None, 1),
            (order_id, None),
            rng.choice(booked_lines)[::6],
        )
        line = list(
            _random_order_line(
                rng,
                *key,
                _value_or_outlier(
                    rng, date(2021, 1, 1 + order_id % 3), _random_date(rng)
                ),
                _random_customer_id(rng),
            )
        )
        line[3], line[5] = _value_or_outlier(
            rng, line[3], 2**31 - 1, -60
        ), _value_or_outlier(rng, line[5])
        received_at = datetime(2021, 1, 1, 20) + timedelta(
            minutes=15 * rng.randrange(24), seconds=rng.randrange(2)
        )
        rows += [(7 * position - 50, received_at, *line)] * rng.choice([1] * 9 + [3])
    rows += [rows[250]] * 300
    rng.shuffle(rows)
    return rows


def _generate_staged_changes(rng: random.Random) -> list[tuple]:
    changes = []
    for stage_no in range(-5, 400, 3):
        key = _value_or_outlier(
            rng, rng.choice(PRODUCT_IDS[4:] + [1] * 12 + [2, 2, 900])
        )
        price = rng.choice(PRICE_TEXTS * 4 + BAD_PRICE_TEXTS)
        changes.append(
            (
                stage_no,
                _value_or_outlier(rng, _random_date(rng)),
                *_random_product(rng, key, price),
            )
        )
    return changes


def _random_number_field(rng: random.Random, number: int) -> str:
    return _value_or_outlier(
        rng,
        str(number),
        f"00{abs(number)}",
        "",
        "x1",
        "+1",
        " 1",
        "1.0",
        "٣",
        str(MAX_ID + 1),
    )


def _maybe_quote(rng: random.Random, text: str | None) -> str:
    text = text or ""
    return (
        '"' + text.replace('"', '""') + '"'
        if rng.random() < 0.3 or set(text) & set('",')
        else text
    )


def _random_name_field(rng: random.Random) -> str:
    names = NAMES + [
        '27" Monitor',
        '"',
        "Acme, Inc.",
        "back\\",
        "\\N",
        "#1",
        "a\rb",
        "null",
    ]
    name = _value_or_outlier(rng, rng.choice(names), "😀" * 250, "x" * 251)
    return _value_or_outlier(
        rng,
        _maybe_quote(rng, name),
        '"unclosed',
        'stray"quote',
        '"early"end',
        "two,fields",
    )


def _generate_transaction_csv_lines(rng: random.Random) -> list[str]:
    lines = []
    for _ in range(400):
        date_field = rng.choice(["{}", "{} 23:59:59"]).format(_random_date(rng))
        date_field = _value_or_outlier(
            rng,
            date_field,
            "",
            "2019-02-30",
            "2019-1-5",
            "2019-01-05 24:00:00",
            "2019-01-05T10:00:00",
        )
        numbers = [
            rng.randrange(300),
            rng.choice(PRODUCT_IDS),
            _value_or_outlier(rng, 2, 2**31 - 1, 2**31),
            60,
            5,
        ]
        fields = [_random_number_field(rng, number) for number in numbers]
        fields.insert(1, date_field)
        lines.append(
            ",".join(_value_or_outlier(rng, fields, fields[:5], [*fields, "extra"]))
        )
    return lines


def _generate_product_csv_lines(rng: random.Random) -> list[str]:
    lines = []
    for key in PRODUCT_IDS * 5:
        price = _maybe_quote(rng, rng.choice(PRICE_TEXTS * 4 + BAD_PRICE_TEXTS))
        product_id, store_id, supplier_id = (
            _random_number_field(rng, number) for number in (key, key % 3, key % 5)
        )
        lines.append(
            ",".join(
                [
                    product_id,
                    _random_name_field(rng),
                    price,
                    _random_name_field(rng),
                    store_id,
                    _random_name_field(rng),
                    supplier_id,
                ]
            )
        )
    return lines


def _generate_customer_csv_lines(rng: random.Random) -> list[str]:
    genders = ["Female", "Male", "", '""', " F ", "é" * 10, "x" * 11]
    keys = [*CUSTOMER_IDS[5:], 7000] * 3
    return [
        ",".join(
            [
                _random_number_field(rng, key),
                _random_name_field(rng),
                rng.choice(genders),
            ]
        )
        for key in keys
    ]


def _distribute_lines_to_files(rng: random.Random, lines: list[str]) -> list[tuple]:
    """Add duplicates and blanks, then assign lines to files round-robin. Each file's first line is treated as its header."""
    lines = [*lines, *lines[:15], "", "", " ", ",,", ",,,,,,", "id,name,other"]
    rng.shuffle(lines)
    file_numbers = [-1, 2, 9, 10, 100]
    return [
        (file_numbers[index % 5], index // 5 + 1, line)
        for index, line in enumerate(lines)
    ] + [(101, 1, "")]
