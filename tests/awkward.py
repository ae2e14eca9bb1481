"""Small synthetic tables covering malformed values, ties, duplicates, orphan records and skewed keys."""

import random
from datetime import date, timedelta
from pathlib import Path

from tests.tables import NEW_YEAR, write_tables

NBSP = "\N{NO-BREAK SPACE}"
RLM = "\N{RIGHT-TO-LEFT MARK}"
MAX_AMOUNT = "99999999999999.9999"

_BAD_BARCODES = [
    None,
    "",
    " ",
    "0",
    "0.0",
    "12.5",
    "n/a",
    "1e25",
    "-7",
    "5",
    "9223372036854775807",
    "1/2",
    "١٢٣",
]
_PRICES = [
    None,
    "",
    "0",
    "-3,5",
    "12,50",
    "12.5",
    "12.50005",
    "9",
    "9",
    "11",
    "14,20",
    "150",
    "2",
    ".5",
    "1e1",
    "0.00001",
    f"{RLM}11,90{NBSP}₪",
    "12 ₪",
    "€5",
    "1,234.50",
    " 7.5\t",
    MAX_AMOUNT,
    "1e14",
    "on request",
]
_STOCK = [
    None,
    "",
    "-1",
    "-1.0",
    "-5",
    "0",
    "10+",
    "15",
    "15",
    "19.9996",
    "20",
    "24.5",
    "50+",
    "+50",
    "107 + ",
    "many+",
]
_BRANDS = [
    None,
    "",
    " ",
    "Alba",
    " CORVO ",
    "corvo",
    "Corv",
    "Duna",
    "Blue",
    "Élan",
    "elan",
    "Vela & Ro",
    "x",
]
_DESCRIPTIONS = [
    None,
    "",
    NBSP,
    "-",
    "Alba Rose 50ml",
    "alba rose 50ML ",
    "Corvo Oud 7,5 ml",
    f"Duna{NBSP}Sol 30{NBSP}ml",
    "Dunna Sol",
    "Vela & Ro - Fig - 1.2.3 ml 50 ml",
    'בושם - 50 מ"ל - Corvo',
    f"{RLM}בושם - Duna",
    "ÉLAN Noir\n100 ml",
    "Gift set by vela/ro",
    "Blue Alba EDP 100 ml",
    "very " * 1500 + "corvo 75ml",
]
_NOTES = [None, None, "", " ", 'say "hi",\r\nthen <go> & stop', "מבצע"]
_RANKS = [
    None,
    float("nan"),
    250_000.0,
    249_999.5,
    400_000.0,
    70_000.0,
    70_000.0,
    *[100.0] * 8,
]
_AMOUNTS = [None, None, 0, -1, 4, 5, 20, 25, "30.1234", 40, 40, MAX_AMOUNT]
_HEADERS = [
    "EAN",
    f" Preis{NBSP}",
    "item",
    "Menge",
    "brand",
    "Lot",
    "lot",
    "upc",
    None,
    " ",
    "ÉTAT",
    "euro  price",
]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_skewed_key(num_keys: int) -> int:
        return 0 if rng.random() < 0.4 else rng.randrange(num_keys)

    def make_barcode(index: int) -> str | None:
        code = 4_000_000_000_000 + index
        variants = [f"{code}"] * 6 + [
            f"00{code}",
            f"{code}.0",
            f" {code}{NBSP}",
            f"{code / 1e12:.12f}E12",
        ]
        return choice(_BAD_BARCODES) if rng.random() < 0.06 else choice(variants)

    def make_asin(index: int) -> str | None:
        return choice(
            [f"B{index:03}"] * 14
            + [f"\tB{index:03} ", f"b{index:03}", None, "N/A", " N/A", " "]
        )

    def random_timestamp():
        offset_us = choice([0, 0, 0, -1, 1, 3_600_000_000])
        return NEW_YEAR + timedelta(
            days=choice([0, 3, 14, 28, 30, 31, 60, 76, 90, 120, 151, 179]),
            microseconds=offset_us,
        )

    def random_barcodes() -> str | None:
        barcodes_csv = ",".join(
            make_barcode(rng.randrange(160)) or "" for _ in range(rng.randint(1, 3))
        )
        return choice([barcodes_csv] * 5 + [None, "", " ", "#N/A"])

    def make_market_row(index: int) -> tuple:
        return (
            make_asin(index),
            choice(_RANKS),
            choice(_RANKS),
            *rng.choices(_AMOUNTS, k=4),
            random_timestamp(),
        )

    offers = [
        (
            offer_id,
            random_skewed_key(9),
            choice([None, "Same", "Same", "a/b: ..", "סחר", "long " * 80]),
            random_timestamp(),
            random_timestamp(),
            choice(["USD", "USD", "EUR", "EUR", "ILS", "eur", None]),
            rng.random() < 0.7,
            rng.random() < 0.4,
            choice([None, "hyphen", "first_token", "other"]),
            choice([None, [], [None], ["DUNA", None], [" corvo", "Blue"]]),
            choice([None, True, False]),
            choice([None, True, False]),
            choice([None, 0, 50]),
            choice([None, 80_000, 500_000]),
        )
        for offer_id in range(48)
    ]
    lines = [
        (
            choice([random_skewed_key(36)] * 30 + [99]),
            row_pos,
            make_barcode(random_skewed_key(120)),
            choice(_DESCRIPTIONS),
            choice(_PRICES),
            choice(_STOCK),
            choice(_BRANDS),
            choice([None, "L1", "L2"]),
            choice(_NOTES),
            random_timestamp(),
        )
        for row_pos in range(2_500)
    ]
    # Offers 36 to 45 duplicate the lines of offer 1 in random order; the last two have one extra duplicate line.
    for offer_id in range(36, 46):
        copied_lines = [line[2:] for line in lines if line[0] == 1]
        copied_lines += copied_lines[:1] if offer_id >= 44 else []
        lines += [
            (offer_id, row_pos, *line)
            for row_pos, line in enumerate(rng.sample(copied_lines, len(copied_lines)))
        ]

    catalog = [
        (
            row_id,
            make_barcode(row_id % 70),
            make_asin(rng.randrange(3) + row_id % 70),
            choice([None, "NULL", " ", *_DESCRIPTIONS[4:-1]]),
            choice([None, None, 0, 2, 1]),
            choice([None, 30, 50, 100]),
            choice(["W", "n/a"]),
            choice([None, "EDP", "Set"]),
            choice([None, 90, 400]),
            choice(_BRANDS),
            choice(_NOTES),
            None,
            None,
            choice(_AMOUNTS),
            choice(_AMOUNTS),
        )
        for row_id in rng.sample(range(200), 200)
    ]
    lookup = [
        (
            make_asin(rng.randrange(150)),
            random_barcodes(),
            random_barcodes(),
            random_timestamp(),
        )
        for _ in range(110)
    ]
    market_listings = [make_market_row(rng.randrange(150)) for _ in range(330)]
    market_history = [
        (index, *make_market_row(random_skewed_key(150)), random_timestamp())
        for index in range(7_500)
    ]
    sheet_rows = []
    for sheet_id in range(60):
        header = rng.sample(_HEADERS[:3], choice([3, 3, 3, 2])) + rng.sample(
            _HEADERS[3:], rng.randrange(4)
        )
        sheet_rows += (
            [(sheet_id, 1, rng.sample(header, len(header)) if sheet_id else [])]
            if sheet_id != 1
            else []
        )
        for row_pos in range(2, rng.randrange(9)):
            sheet_rows.append(
                (
                    sheet_id,
                    row_pos,
                    rng.choices(
                        [None, "", "NA", " NA", "12", "a=b"], k=rng.randrange(8)
                    ),
                )
            )

    return write_tables(
        folder,
        offer_files=offers,
        offer_lines=lines,
        sheet_rows=sheet_rows,
        header_aliases=[
            ("ean", "barcode"),
            ("upc", "barcode"),
            ("preis", "price"),
            ("euro  price", "price"),
            ("item", "description"),
            ("menge", "qnty"),
        ],
        catalog_listings=catalog,
        restricted_brands=[
            (brand,)
            for brand in (
                None,
                "",
                " ",
                "&",
                "corvo",
                "corvo",
                "duna",
                "Blue",
                "élan ",
                "vela & ro",
            )
        ],
        lookup_listings=lookup + lookup[:15],
        market_listings=market_listings + market_listings[:20],
        market_history=market_history + market_history[:300],
        exchange_rates=[
            (
                date(2026, 1, 1) + timedelta(days=day),
                currency,
                f"{rate + day / 997:.6f}",
            )
            for currency, rate, days in (
                ("USD", 1, [-5]),
                ("EUR", 1, [3, 31, 125]),
                ("ILS", 0, [90, 250]),
            )
            for day in days
        ],
    )
