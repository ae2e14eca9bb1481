"""Default header aliases, recognized without any configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import string_array_literal

# Lowercase headers that suppliers use for each field. Internal whitespace is significant.
HEADER_SPELLINGS = {
    "barcode": (
        "ean",
        "barcode",
        "ean code",
        "ean barcode",
        "bar code",
        "gencod",
        "upc #",
        "eancode",
        "mpn",
        "upc",
        "ean-code",
        "codice ean",
        "upc code",
        "ean article",
        "ברקוד",
    ),
    "description": (
        "product name",
        "item",
        "bezeichnung",
        "itemname",
        "nombre articulo",
        "name",
        "artikel",
        "item description",
        "désignation du produit",
        "referenza",
        "descrizione",
        "descrizione prodotto",
        "title",
        "descripcion",
        "material description",
        "designation",
        "product description",
        "material name en",
        "descripción",
        "brief description",
        "שם פריט",
        "תיאור",
        "תאור פריט",
        "תיאור פריט",
        "שם",
        "פריט",
        "תאור מוצר",
        "שם המוצר",
    ),
    "price": (
        "offer",
        "preis eur",
        "price usd.",
        "price (usd)",
        "price (eur)",
        "precio",
        "net price",
        "euro price",
        "€ price",
        "price eur",
        "net price [eur]",
        "final price",
        "price (aed)",
        "euro",
        "net",
        "preis",
        "price\N{NO-BREAK SPACE} ($)",
        "euros",
        "usd price",
        "unit price",
        "price (t2)",
        "net . price",
        "price w/o vat",
        "offer eur",
        "special price",
        "special price euro",
        "usd",
        "net net",
        "price usd",
        "prix",
        "rtl €",
        "price per dzn in aed",
        "price per dozen in aed",
        "cost",
        "retail",
        "net. price",
        "euro  price",
        "eur",
        "price euro",
        "selling price",
        "export price euro",
        "sales price eur/pcs",
        "currentcost",
        "מחיר פיצוץ",
        "מחיר",
        "מחירון 01",
        "מחירון",
        "מחיר ליחידה",
        "נטו",
        "תמחור חדש",
        "עלות",
        "מחיר סיטונאות מבצע",
    ),
    "qnty": (
        "qty",
        "stock",
        "menge",
        "qty.",
        "unidades",
        "in stock",
        "max qty",
        "qty available",
        "pcs",
        "uni",
        "av.stock",
        "direct av. st.",
        "stock supp",
        "quantity",
        "units",
        "q.ty",
        "incoming",
        "qty per cs.",
        "ctn packaging",
        "carton packaging",
        "available",
        "delivered",
        "leftover",
        "כמות במלאי",
        "כמות",
        "מלא",
        "מלאי",
        "בודד",
        "כמות מלאי",
    ),
    "brand": (
        "marca",
        "marque",
        "line",
        "signature",
        "מותג",
    ),
}

DEFAULT_ALIASES = {
    header: field for field, headers in HEADER_SPELLINGS.items() for header in headers
}


def build_alias_table(
    spark: SparkSession, aliases: dict[str, str] = DEFAULT_ALIASES
) -> DataFrame:
    """Build a DataFrame of aliases with the schema of the header_aliases input."""
    alias_map = F.map_from_arrays(
        string_array_literal(aliases), string_array_literal(aliases.values())
    )
    return spark.range(1, numPartitions=1).select(
        F.explode(alias_map).alias("header_text", "field_name")
    )
