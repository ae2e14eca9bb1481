"""Test jobs on small synthetic edge cases against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from offerprep.jobs import all_jobs
from tests.tables import NEW_YEAR, write_tables

ONE_MICROSECOND = timedelta(microseconds=1)
MONTH_BEFORE_RUN = datetime(2026, 6, 1, tzinfo=timezone.utc)


def day(offset):
    return NEW_YEAR + timedelta(days=offset)


def offer(offer_id, supplier_id=1, sent=0, currency="USD", **extra_fields):
    return {
        "offer_id": offer_id,
        "supplier_id": supplier_id,
        "sent_at": day(sent),
        "currency": currency,
        **extra_fields,
    }


def lines(*rows):
    """Build offer lines from (offer_id, barcode, price, qnty, description) tuples, with a 1-based row_pos."""
    columns = ("offer_id", "barcode", "price", "qnty", "description")
    return [
        {"row_pos": row_pos, **dict(zip(columns, row))}
        for row_pos, row in enumerate(rows, start=1)
    ]


def catalog(*rows):
    return [(catalog_row, *row) for catalog_row, row in enumerate(rows, start=1)]


def market(asin, price=30, fee=5, rank=1, exported_at=NEW_YEAR):
    return asin, rank, rank, price, None, None, fee, exported_at


def snapshot(snapshot_id, asin, exported_at, price=30, rank=1):
    return snapshot_id, *market(asin, price, 5, rank, exported_at)


# 2 January 2026 is a Friday.
RATES = [
    (date(2026, 1, 1), "USD", 1),
    (date(2026, 1, 2), "EUR", "1.100005"),
    (date(2026, 1, 5), "EUR", 2),
]

ALL_OUTCOMES_TABLES = dict(
    offer_files=[offer(1), offer(2, sent=31)],
    offer_lines=lines(
        (1, "0", "1", "5", "Corvo x"),
        (1, "1", "1", "5", "Corvo x"),
        (1, "1", "1", "19"),
        (1, "2"),
        (1, "3"),
        (1, "4"),
        (1, "5"),
        (1, "6"),
        (1, "1", None, "20"),
        (2, "1"),
    ),
    restricted_brands=[("corvo",)],
    catalog_listings=catalog(
        ("1", "A"), ("3", "C", None, 1), ("4", "D"), ("5", "E"), ("6", "F")
    ),
    market_listings=[
        market("A"),
        market("C"),
        market("E", rank=250_000),
        market("F", fee=None),
    ],
)
THREE_SOURCES_TABLES = dict(
    offer_files=[offer(1, 1), offer(2, 2, currency="EUR"), offer(3, 1, sent=9)],
    offer_lines=lines(
        (1, "1", "1"),
        (3, "1", "4000"),
        (2, "2", "1500"),
        (1, "3", "2000"),
        (1, "4", "50"),
        (1, "5", "25"),
    ),
    catalog_listings=catalog(
        ("1", "A"), ("2", "A"), ("3", "B"), ("4", "C"), ("5", "D")
    ),
    market_listings=[
        market("A", 6005),
        market("B", 8005),
        market("C", 60),
        market("D"),
    ],
    exchange_rates=RATES,
)

# Maps each job name to (input tables, expected rows).
CASES = {
    "listing_margins": (
        dict(
            offer_files=[offer(1, sent=3, currency="EUR"), offer(2, currency="EUR")],
            offer_lines=lines((1, "1", "10"), (1, "2", "0"), (2, "1", "10")),
            catalog_listings=catalog(("1", "A"), ("2", "A")),
            market_listings=[market("A", 40), market("A", "27.0002")],
            exchange_rates=RATES,
        ),
        [
            (
                1,
                1,
                "A",
                1,
                Decimal("22.0002"),
                Decimal("11.0001"),
                Decimal("11.0001"),
                1.0,
            ),
            (2, 3, "A", 1, Decimal("22.0002"), None, None, None),
        ],
    ),
    "top_margin_listings": (
        dict(
            offer_files=[offer(1), offer(2)],
            offer_lines=lines(
                (1, "1", "20"), (1, "2", "10"), (1, "3", "10"), (2, "1", "25")
            ),
            catalog_listings=catalog(
                *[("1", asin) for asin in "ABCDEFGHIJK"], ("2", "K"), ("3", "K")
            ),
            market_listings=[market(asin) for asin in "ABCDEFGHIJK"],
            exchange_rates=RATES,
        ),
        [
            (1, 1, "K", 2, 2, 15),
            *[
                (1, rank, asin, 1, 1, 5)
                for rank, asin in enumerate("ABCDEFGHI", start=2)
            ],
        ],
    ),
    "cheapest_supplier": (
        dict(
            offer_files=[
                offer(1, 1),
                offer(2, 1),
                offer(3, 2, currency="EUR"),
                offer(4, 3, currency=None),
            ],
            offer_lines=lines(
                (1, "1", "2"),
                (2, "1", "10"),
                (3, "1", "5"),
                (4, "1", "1"),
                (1, "2", "7"),
            ),
            exchange_rates=RATES,
        ),
        [(1, 1, 2, 10, 2, 10, 2), (2, 1, 1, 7, None, None, 1)],
    ),
    "supplier_price_history": (
        dict(
            offer_files=[
                offer(n, sent=sent, currency=None)
                for n, sent in ((5, 0), (1, 1), (2, 2), (3, 4), (4, 4))
            ],
            offer_lines=lines(
                (5, "1", "10"),
                (1, "1", None),
                (2, "1", "10"),
                (3, "1", "12"),
                (4, "1", "10"),
            ),
        ),
        [
            (1, 1, 1, 10, None, day(0), day(4), 2),
            (1, 1, 2, 12, None, day(4), day(4), 1),
            (1, 1, 3, 10, None, day(4), None, 1),
        ],
    ),
    "price_outliers": (
        dict(
            offer_files=[offer(n) for n in range(6)],
            offer_lines=lines(
                *[
                    (n, "1", price)
                    for n, price in enumerate(["2.99", "3", "9", "12", "27", "27.01"])
                ],
                *[(n, "2", price) for n, price in enumerate(["1", "1", "1", "99"])],
            ),
        ),
        [
            (0, 1, "USD", Decimal("2.99"), 9, 6, "low"),
            (5, 1, "USD", Decimal("27.01"), 9, 6, "high"),
        ],
    ),
    "offer_changes": (
        dict(
            offer_files=[offer(2), offer(1), offer(9, 2)],
            offer_lines=lines(
                (1, "1", "5"),
                (1, "2", None),
                (1, "3", None),
                (1, "4", "7"),
                (2, "1", "6"),
                (2, "01", "5"),
                (2, "2", None),
                (2, "3", "8"),
                (2, "5", "9"),
                (9, "1", "1"),
            ),
        ),
        [
            (2, 3, 1, "repriced", None, 8),
            (2, 4, 1, "removed", 7, None),
            (2, 5, 1, "added", None, 9),
        ],
    ),
    "resent_offers": (
        dict(
            offer_files=[
                offer(1, sent=5),
                offer(2),
                offer(3),
                offer(4),
                offer(5),
                offer(6, 2),
                offer(7),
                offer(8),
            ],
            offer_lines=lines(
                (1, "1"),
                (1, "2"),
                (2, "2"),
                (2, "1"),
                (3, "1"),
                (3, "2"),
                (4, "1"),
                (4, "2"),
                (4, "2"),
                (5, "1"),
                (5, "2", ""),
                (6, "1"),
                (6, "2"),
            ),
        ),
        [(1, 1, 2, 2), (3, 1, 2, 2)],
    ),
    "best_sources": (
        THREE_SOURCES_TABLES,
        [
            ("A", 2, 2, 2, 3000, 6000, 3000),
            ("B", 3, 1, 1, 2000, 8000, 6000),
            ("C", 4, 1, 1, 50, 55, 5),
            ("D", 5, 1, 1, 25, 25, 0),
        ],
    ),
    "purchase_plan": (
        THREE_SOURCES_TABLES,
        [
            (1, "B", 3, 1, 2000, 6000, 40_000, True),
            (2, "A", 2, 2, 3000, 3000, 100_000, True),
            (3, "C", 4, 1, 50, 5, 101_000, False),
        ],
    ),
    "rank_spells": (
        dict(
            market_history=[
                snapshot(4, "A", day(0)),
                snapshot(4, "A", day(0)),
                snapshot(1, " A", day(99), rank=249_999),
                snapshot(2, "A", day(99), rank=250_000),
                snapshot(3, "A", day(100), rank=None),
            ]
        ),
        [("A", 1, True, day(0), day(99), 2), ("A", 2, False, day(99), None, 2)],
    ),
    "market_trailing_prices": (
        dict(
            market_history=[
                snapshot(1, "A", day(0), 30),
                snapshot(2, "A", day(30) - ONE_MICROSECOND, 0),
                snapshot(3, "A", day(30), 60),
                snapshot(4, "A", day(30), None),
                snapshot(5, "A", day(90), None),
            ]
        ),
        [
            (1, "A", day(0), 1, 1, 30, 30, 30),
            (2, "A", day(30) - ONE_MICROSECOND, 2, 2, 15, 15, 0),
            (3, "A", day(30), 2, 3, 30, 30, 30),
            (4, "A", day(30), 2, 3, 30, 30, 30),
            (5, "A", day(90), 0, 2, None, 30, 30),
        ],
    ),
    "report_as_of_receipt": (
        dict(
            offer_files=[offer(n, received_at=day(n)) for n in (1, 2, 3)],
            offer_lines=lines((1, "1"), (2, "1"), (3, "1")),
            catalog_listings=catalog(("1", "A")),
            market_history=[
                snapshot(8, "A", day(2), 40),
                snapshot(7, "A", day(2)),
                snapshot(1, "A", day(2) + ONE_MICROSECOND, rank=None),
            ],
        ),
        [(2, 1, "A", 8, day(2), 40, 5)],
    ),
    "line_outcomes": (
        ALL_OUTCOMES_TABLES,
        [
            (1, 1, None, "bad_barcode"),
            (1, 2, 1, "restricted"),
            (1, 3, 1, "low_stock"),
            (1, 4, 2, "unmatched"),
            (1, 5, 3, "no_permitted_listing"),
            (1, 6, 4, "no_market_data"),
            (1, 7, 5, "slow_seller"),
            (1, 8, 6, "incomplete_market"),
            (1, 9, 1, "reported"),
            (2, 10, 1, "reported"),
        ],
    ),
    "supplier_funnel": (
        ALL_OUTCOMES_TABLES,
        [
            ("all", None, None, 2, 10, 1, 1, 1, 2, 3, 2, 1, 0.2),
            ("month", 1, date(2026, 1, 1), 1, 9, 1, 1, 1, 2, 3, 1, 1, 1 / 9),
            ("month", 1, date(2026, 2, 1), 1, 1, 0, 0, 0, 0, 0, 1, 1, 1.0),
            ("supplier", 1, None, 2, 10, 1, 1, 1, 2, 3, 2, 1, 0.2),
        ],
    ),
    "threshold_sensitivity": (
        dict(
            offer_files=[offer(1), offer(2)],
            offer_lines=lines((1, "1", "1", "10"), (1, "1", "1", "10"), (2, "2")),
            catalog_listings=catalog(("1", "A"), ("2", "B")),
            market_listings=[market("A"), market("B", rank=100_000)],
        ),
        [
            (min_stock, max_rank, *[count] * 4)
            for min_stock, counts in {
                0: "1122",
                10: "1122",
                20: "0011",
                50: "0011",
                100: "0011",
            }.items()
            for max_rank, count in zip(
                (50_000, 100_000, 250_000, 500_000), map(int, counts)
            )
        ],
    ),
    "restricted_brand_opportunity": (
        dict(
            offer_files=[offer(1), offer(2, 2), offer(3, 3, allowed_brands=["Corvo"])],
            offer_lines=lines(
                (1, "1", "1", "20", "Corvo x"),
                (2, "1", "1", None, "corvo"),
                (1, "2", "1", "19", "Corvo x"),
                (3, "2", "1", "20", "Corvo x"),
                (1, "3", "1", "20", "Duna x"),
            ),
            restricted_brands=[("corvo",), ("duna",)],
            catalog_listings=catalog(("1", "A"), ("1", "B"), ("2", "C")),
            market_listings=[market("A"), market("C")],
        ),
        [("corvo", 2, 2, 1, 1), ("duna", 1, 1, 1, 0)],
    ),
    "cell_quality_profile": (
        dict(
            offer_files=[offer(1), offer(2, has_stock=False)],
            offer_lines=lines(
                (1, "0", "1", "-1"), (1, "x", None, "50+"), (2, "7", "2,5", "many")
            ),
        ),
        [
            (1, "barcode", 3, 0, 2, "0", 1),
            (1, "price", 3, 1, 0, None, 0),
            (1, "qnty", 2, 0, 1, "-1", 1),
        ],
    ),
    "barcode_check_digit_audit": (
        dict(
            offer_lines=lines(
                (1, "4006381333931"),
                (1, "4006381333932"),
                (2, "04006381333932"),
                (1, "-17"),
                (1, "18"),
            ),
            catalog_listings=catalog(("4006381333931", "A")),
        ),
        [
            (-17, "out_of_range", None, False, 1, 1),
            (18, "check_digit", 17, False, 1, 1),
            (4006381333932, "check_digit", 4006381333931, True, 2, 2),
        ],
    ),
    "frequent_missing_barcodes": (
        dict(
            offer_lines=lines(
                *[(1, "1")] * 2_996,
                *[(1, "2")] * 3,
                (1, "3"),
                *[(1, "4")] * 9,
                (1, "0"),
            ),
            catalog_listings=catalog(("4", None)),
        ),
        [(1, 2_996, 3_000), (2, 3, 3_000)],
    ),
    "size_mismatches": (
        dict(
            offer_files=[offer(1, has_stock=False)],
            offer_lines=lines(
                *[
                    (1, "1", "1", None, text)
                    for text in ("50ml+7ml", "No 5 7,5 ML", '30 מ"ל', "9 oz")
                ]
            ),
            catalog_listings=catalog(("1", "A", None, None, 50), ("1", "B")),
        ),
        [(1, 2, "A", 1, Decimal("7.5"), 50), (1, 3, "A", 1, 30, 50)],
    ),
    "catalog_conflicts": (
        dict(
            catalog_listings=catalog(
                ("1", "A", "x", 2),
                ("01", " A", "X", 1),
                ("2", "A", "x", 0),
                ("2", "A", None, None),
                ("3", "A", "x", 1),
            )
        ),
        [(1, "A", 2, 1, False, True, 2), (2, "A", 2, 3, False, False, 1)],
    ),
    "prohibited_leaks": (
        dict(
            offer_files=[offer(1), offer(2)],
            offer_lines=lines((1, "1"), (2, "1"), (1, "2"), (1, "3")),
            catalog_listings=catalog(
                ("1", "A"), (None, "A", None, 1), ("1", "A", None, 1), ("3", "a")
            ),
            lookup_listings=[("A", "2")],
            market_listings=[market("A"), market("a")],
        ),
        [(1, "A", "catalog", 2, True, 2), (2, "A", "lookup", 2, False, 1)],
    ),
    "hidden_upc_matches": (
        dict(
            offer_files=[offer(1)],
            offer_lines=lines((1, "1"), (1, "2"), (1, "3")),
            catalog_listings=catalog(("3", "C")),
            lookup_listings=[("A", "9", "1, 2,3,1"), ("B", None, "2")],
        ),
        [(1, "A", 1, True), (2, "A", 1, False)],
    ),
    "consolidate_legacy_stock": (
        dict(
            offer_files=[offer(1), offer(2, has_stock=False)],
            offer_lines=lines(
                (1, "1", "1", "50+"),
                (1, "1"),
                (1, "1", "1", "19"),
                (1, "2"),
                (1, "2"),
                (2, "1"),
            ),
        ),
        [(1, 1, 49, 50, True, 1, 2), (1, 2, -2, None, False, 2, 2)],
    ),
    "merged_line_conflicts": (
        dict(
            offer_files=[offer(1)],
            offer_lines=lines(
                (1, "1", "5", "20", "x"),
                (1, "1", "6", "30", " X"),
                (1, "1", "1", "19", "y"),
                (1, "2", None, None, "x"),
                (1, "2", None, None, "y"),
                (1, "3", "5", "20", "x"),
                (1, "3", None, "20", " "),
            ),
        ),
        [(1, 1, 2, 1, 5, 6, 50, 20), (1, 2, 2, 2, None, None, None, None)],
    ),
    "split_stock_losses": (
        dict(
            offer_files=[offer(1)],
            offer_lines=lines(
                (1, "1", "6", "10"),
                (1, "1", "5", "10+"),
                (1, "2", "5", "19"),
                (1, "2", "5", "19"),
                (1, "2", "5"),
                (1, "3", "5", "15"),
                (1, "3", "5", "7"),
                (1, "3", "5", "-3"),
            ),
        ),
        [(1, 1, 2, 20, 5)],
    ),
    "barcode_uniqueness": (
        dict(
            offer_lines=lines(
                (1, "7"), (1, "007.0"), (1, "8"), (2, "7"), (2, "0"), (2, "0"), (3, "x")
            )
        ),
        [(1, 3, 3, 2, False), (2, 3, 1, 1, True), (3, 1, 0, 0, True)],
    ),
    "unknown_header_ranking": (
        dict(
            sheet_rows=[
                (1, 1, ["EAN", "description", "Kosten", "Lot", " lot"]),
                (2, 1, ["ean", "description", "price", "LOT", "Lager", None]),
                (3, 1, ["ean", "description", "price", "qnty", "Lager", "Art"]),
                (3, 2, ["not a header"]),
            ],
            header_aliases=[("ean", "barcode")],
        ),
        [
            ("art", 1, 0, 0, 4),
            ("kosten", 1, 1, 0, 2),
            ("lager", 2, 0, 1, 3),
            ("lot", 2, 1, 1, 1),
        ],
    ),
    "market_refresh_worklist": (
        dict(
            offer_files=[offer(1)],
            offer_lines=lines((1, "1")),
            catalog_listings=catalog(("1", "A"), ("1", "B"), ("1", "C")),
            market_listings=[
                market("A"),
                market("A", rank=None, exported_at=MONTH_BEFORE_RUN),
                market("B", exported_at=MONTH_BEFORE_RUN - ONE_MICROSECOND),
                market("D"),
            ],
        ),
        [
            ("B", "stale", MONTH_BEFORE_RUN - ONE_MICROSECOND, 1),
            ("C", "absent", None, 1),
        ],
    ),
    "recover_listings": (
        dict(
            offer_files=[offer(1), offer(2)],
            offer_lines=lines(
                (1, "1"),
                (1, "2"),
                (1, "02"),
                (1, "3"),
                (1, "4"),
                (1, "5", None, "19"),
                (2, "2"),
            ),
            catalog_listings=catalog(("1", "A", None, 1)),
            lookup_listings=[
                ("B", "1, 2,2,5,9"),
                ("C", "N/A", "002,3"),
                ("D", " ", "4"),
                (None, "4"),
            ],
        ),
        [(2, 1, "B"), (2, 1, "C"), (2, 2, "B"), (2, 2, "C"), (3, 1, "C")],
    ),
    "build_listing_index": (
        dict(
            catalog_listings=catalog(
                ("01", "A", "first"),
                ("1", "A", "second", 1),
                ("1", "a"),
                ("2", "A", None, 1),
                ("2", "A"),
                ("3", None),
                ("0", "A"),
            ),
            lookup_listings=[("A", "2,4"), ("B", "4")],
            market_listings=[market("A"), market("A"), market("B", fee=None)],
        ),
        [
            *[(1, "catalog", "A", 1, "first", *[None] * 4, 30, 5)] * 2,
            (1, "catalog", "a", 3, *[None] * 7),
            (2, "catalog", *[None] * 9),
            (3, "catalog", *[None] * 9),
            *[(4, "lookup", "A", *[None] * 6, 30, 5)] * 2,
            (4, "lookup", "B", *[None] * 8),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected job's rows. Jobs run concurrently, as one small job leaves most cores idle."""

    def run_job(name: str, data_dir: str) -> list[tuple]:
        rows = [
            tuple(row.values())
            for row in all_jobs()[name](spark, data_dir).toArrow().to_pylist()
        ]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in job_names
    }
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_job, name, input_dir)
            for name, input_dir in input_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][1]
