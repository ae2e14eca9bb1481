import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerprep.functions import brands, cells, labels, text
from tests.awkward import NBSP, RLM


def apply(spark, function, values):
    df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(values).cast("array<string>")).alias("cell")
    )
    return [row[0] for row in df.select(function("cell")).collect()]


def stock(cell):
    return F.struct(*cells.parse_stock(cell))


def stock_label(cell):
    return labels.format_stock(*cells.parse_stock(cell))


def price_label(cell):
    return labels.format_price(cells.parse_price(cell))


def dated_name(cell):
    return labels.report_name(cell, date(2026, 3, 9))


EXAMPLES = {
    cells.parse_barcode: {
        "0012345678905": 12345678905,
        "4006381333931.0": 4006381333931,
        "4.006381333931E12": 4006381333931,
        f"\t-7{NBSP}": -7,
        "+5.": 5,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0": None,
        "-0.0": None,
        "12.5": None,
        "1." + "0" * 30 + "1": None,
        "1e25": None,
        "1e2147483647": None,
        "1e-2147483647": None,
        "١٢٣": None,
        f"{RLM}12": None,
        "1 2": None,
        "n/a": None,
        "": None,
        None: None,
    },
    cells.parse_price: {
        f"{RLM}12,50{NBSP}₪": Decimal("12.5"),
        " 7.5 ": Decimal("7.5"),
        "1,234": Decimal("1.234"),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0e999": 0,
        "1e-2147483647": 0,
        "1e2147483647": None,
        "99999999999999.99995": None,
        "1,234.50": None,
        "€5": None,
        "12 ₪": None,
        ".": None,
    },
    stock: {
        "50+": (50, True),
        "+50": (50, False),
        "107 + ": (107, True),
        "many+": (None, True),
        "-1": (None, False),
        "-2": (-2, False),
        "1,200": (None, False),
        None: (None, False),
    },
    stock_label: {
        "80+": "80+",
        "100": "100",
        "0": "0",
        "24.50": "24.5",
        "100.005": "100.005",
        "many+": None,
    },
    price_label: {
        "12,5": "12.5000",
        "0": "0.0000",
        "on request": "no price",
        None: "no price",
    },
    dated_name: {"Alba S/A": "Alba S/A 09.03.2026", "": " 09.03.2026", None: "FINAL"},
    cells.clean_asin: {f" b0X{NBSP}": "b0X", "#N/A": None, " N/A": "N/A", "\t": None},
    cells.parse_size_ml: {
        "No 5 EDP 7,5 ML": Decimal("7.5"),
        'בושם 100 מ"ל': 100,
        "3x10ml 50ml": 10,
        "1.2.3ml 50ml": None,
        "5 oz": None,
    },
    brands.starts_with_hebrew: {
        " א": True,
        "ת": True,
        chr(0x5EB): False,
        f"{RLM}א": False,
        "50 א": False,
        "": False,
    },
    brands.brand_from_first_token: {
        " Vela & Ro x": "vela",
        f"ÉLAN{NBSP}Noir": "élan",
        " ": None,
        None: None,
    },
    brands.brand_from_hyphen: {
        "Alba Rose - EDP - 50": "alba rose",
        "בושם - 50 - Alba Rose": "alba rose",
        "Jean-Luc - x": "jean",
        "No Hyphen": "no hyphen",
        " - x": None,
    },
    text.tokens: {"Élan 50ML, élan-50": ["élan", "50", "ml"], "--": []},
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_column_functions_return_expected_values(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    examples = EXAMPLES[function]
    assert dict(zip(examples, apply(spark, function, list(examples)))) == examples


def exact_number(cell: str) -> Decimal | None:
    cell = cell.strip(text.WHITE_SPACE)
    return (
        Decimal(cell)
        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell)
        else None
    )


NUMBER_LIKE = st.lists(
    st.from_regex(
        r"\s?[+-]?[0-9]{0,21}\.?0{0,22}[0-9]?([eE][+-]?[0-9]{1,2})?\s?", fullmatch=True
    )
    | st.text("0159.eE+- x", max_size=6),
    min_size=60,
    max_size=60,
)


@given(NUMBER_LIKE)
def test_parse_barcode_matches_exact_arithmetic(spark, values):
    numbers = map(exact_number, values)
    expected = [
        int(n) if n and n == int(n) and -(2**63) <= n < 2**63 else None for n in numbers
    ]
    assert apply(spark, cells.parse_barcode, values) == expected


@given(NUMBER_LIKE)
def test_parse_price_matches_exact_arithmetic(spark, values):
    decimal_context = Context(prec=20_000, rounding=ROUND_HALF_UP)
    rounded = [
        None if n is None else decimal_context.quantize(n, Decimal("0.0001"))
        for n in map(exact_number, values)
    ]
    assert apply(spark, cells.parse_price, values) == [
        None if n is None or abs(n) >= 10**14 else n for n in rounded
    ]
