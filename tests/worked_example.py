"""A synthetic German price list and its manually calculated expected report."""

from decimal import Decimal

HEADERS = ["EAN Code", "Bezeichnung", "Preis EUR", "Menge", "Lot"]
LINES = [
    ["4000000000011", "Alba Rose 50ml", "12,50", "30", "L1"],
    ["4000000000011", "Alba Rose EDP", "11,90", "50+", "L2"],
    ["4000000000028", "Brio Noir 100ml", "20,00", "15", "L3"],
    ["4000000000028", "Brio Noir 100ml", "19,00", "15", "L4"],
    ["4000000000035", "Corvo Oud 75ml", "40,00", "100", "L5"],
    ["4000000000042", "Duna Sol 30ml", "8,25", "20", "L6"],
    ["0012345678905", "Elmo Mint 50ml", "5,00", None, "L7"],
    ["unknown", "Faro Sea 50ml", "6,00", "40", "L8"],
    ["0", "Faro Sky 50ml", "6,00", "40", "L9"],
    ["4000000000059", "Gala Iris 90ml", "33,00", "60", "L10"],
    ["4000000000066", "Halo Musk 50ml", "14,00", "25", "L11"],
    ["4000000000073", "Iris Blanc 50ml", "9,00", "40", "L12"],
    ["4000000000080", "Juno Fig 50ml", "7,00", "40", "L13"],
]

TABLES = {
    "restricted_brands": [("corvo",), ("duna",)],
    "catalog_listings": [
        (1, "4000000000011", "B01", "ALBA-ROSE-50", None),
        (2, "4000000000011", "B02", "ALBA-ROSE-2PK", 0),
        (3, "4000000000028", "B03", "BRIO-100", None),
        (4, "4000000000035", "B04", "CORVO-75", None),
        (5, "4000000000042", "B05", None, None),
        (6, "4000000000059", "B06", "GALA-90", 1),
        (7, "4000000000073", "B07", "IRIS-50", None),
    ],
    "lookup_listings": [
        ("B08", None, "012345678905, 012345678912"),
        ("B09", "4000000000066, 4000000000998", None),
        ("B09", "4000000000066", None),
        ("B10", "4000000000999", "4000000000080"),
        ("B11", None, None),
    ],
    "market_listings": [
        ("B01", 1000, 1200, 30, 28.5, 29, 5.1),
        ("B02", 2000, 2500, 55, 54, 56, None),
        ("B03", 100, 100, 45, 45, 45, 5),
        ("B04", 100, 100, 90, 90, 90, 5),
        ("B05", 249_999, 249_999, None, 19, None, 4),
        ("B06", 100, 100, 70, 70, 70, 5),
        ("B07", 250_000, 100, 20, 20, 20, 4),
        ("B08", 500, 600, 15, 16, 14.5, 3.2),
        ("B09", 700, 800, 41, 40, 42, 6),
        ("B10", 100, 100, 25, 25, 25, 4),
    ],
}
OFFER_TABLES = {
    "offer_files": [
        {"offer_id": 1, "report_name": "Angebot", "allowed_brands": ["Duna"]}
    ],
    "offer_lines": [
        (1, row_pos, *line[:4], None, line[4]) for row_pos, line in enumerate(LINES, 1)
    ],
}

COMPARED_COLUMNS = [
    "asin",
    "barcode",
    "description",
    "qnty",
    "price",
    "fba_fee",
    "bb",
    "lot",
    "brand",
]
EXPECTED_REPORT = [
    (
        "B01",
        4000000000011,
        "ALBA-ROSE-50",
        "80+",
        "11.9000",
        Decimal("5.1"),
        Decimal("28.5"),
        "L1",
        "alba",
    ),
    ("B05", 4000000000042, "Duna Sol 30ml", "20", "8.2500", 4, 19, "L6", "duna"),
    (
        "B08",
        12345678905,
        "Elmo Mint 50ml",
        None,
        "5.0000",
        Decimal("3.2"),
        Decimal("14.5"),
        "L7",
        "elmo",
    ),
    ("B09", 4000000000066, "Halo Musk 50ml", "25", "14.0000", 6, 40, "L11", "halo"),
]
MISSING_BARCODES = ["12345678905", "4000000000066", "4000000000080"]
CANDIDATE_ASINS = ["B01", "B02", "B05", "B07", "B08", "B09"]
