"""Incremental updates to a stored copy of the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.cells import clean_asin
from offerprep.functions.text import column
from offerprep.operators.catalog import dedupe_listings
from offerprep.operators.joins import skew_join
from offerprep.operators.market import filter_complete_market
from offerprep.operators.sequences import first_per_group
from offerprep.plans.run import SourcingRun
from offerprep.storage.folders import resolve_output_folder, save_table
from offerprep.storage.tables import KeyedTable

_BARCODE_ASIN_KEY = ["barcode", "asin"]


def upsert_offered_pairs(table: KeyedTable, offered_pairs: DataFrame) -> None:
    """Upsert barcode-ASIN pairs, setting ``last_offered_at`` to ``offered_at`` where it is null or older."""
    updates = offered_pairs.join(table.read(), _BARCODE_ASIN_KEY, "left").filter(
        "last_offered_at IS NULL OR last_offered_at < offered_at"
    )
    table.merge(
        updates.selectExpr(
            *_BARCODE_ASIN_KEY,
            "sku",
            "prohibited",
            "coalesce(origin, 'lookup') AS origin",
            "offered_at AS last_offered_at",
        )
    )


def merge_recovered_into_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge recovered pairs into a stored catalog to avoid repeat lookups, and record when each was last offered."""
    run = SourcingRun.standard(spark, data_dir)
    table = KeyedTable(
        spark,
        resolve_output_folder(spark, out_dir, "catalog_pairs") + "/pairs",
        _BARCODE_ASIN_KEY,
    )
    if not table.exists():
        pairs = dedupe_listings(
            run.catalog.select(*_BARCODE_ASIN_KEY, "catalog_row", "sku", "prohibited")
        )
        table.replace(
            pairs.selectExpr(
                *_BARCODE_ASIN_KEY,
                "sku",
                "prohibited",
                "'catalog' AS origin",
                "timestamp(NULL) AS last_offered_at",
            )
        )
    lines_with_sent_at = skew_join(
        run.kept_lines,
        run.inputs["offer_files"].select("offer_id", "sent_at"),
        "offer_id",
    )
    latest_offer_times = lines_with_sent_at.groupBy("barcode").agg(
        F.expr("max(sent_at) AS offered_at")
    )
    upsert_offered_pairs(
        table,
        skew_join(
            run.listing_index.select(*_BARCODE_ASIN_KEY), latest_offer_times, "barcode"
        ),
    )
    return table.read()


def refresh_catalog_market_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh stale Buy Box prices and fees in a stored copy of the catalog from the latest market exports.

    Returns each row's values with an ``outcome`` of 'updated', 'unchanged' or 'no_data'.
    """
    run = SourcingRun.standard(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "catalog_copy")
    table = KeyedTable(spark, f"{folder}/catalog", ["catalog_row"])
    if not table.exists():
        table.replace(run.inputs["catalog_listings"])
    catalog = table.read()

    exports = filter_complete_market(run.market).selectExpr(
        "asin", "-unix_micros(exported_at) AS age", "bb", "fba_fee", "exported_at"
    )
    latest_values = first_per_group(exports, ["asin"], ["age", "bb", "fba_fee"])
    existing_values = catalog.select(
        "catalog_row", clean_asin("asin").alias("asin"), "old_bb", "old_fba_fee"
    )
    outcomes = skew_join(existing_values, latest_values, "asin", "left").selectExpr(
        "catalog_row",
        "asin",
        "coalesce(bb, old_bb) AS bb",
        "coalesce(fba_fee, old_fba_fee) AS fba_fee",
        "exported_at",
        """CASE WHEN exported_at IS NULL THEN 'no_data'
                WHEN bb = old_bb AND fba_fee = old_fba_fee THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )
    outcomes = save_table(outcomes, f"{folder}/outcomes")

    updates = outcomes.filter("outcome = 'updated'").selectExpr(
        "catalog_row", "bb AS old_bb", "fba_fee AS old_fba_fee"
    )
    table.merge(
        catalog.drop("old_bb", "old_fba_fee")
        .join(updates, "catalog_row")
        .select(*map(column, catalog.columns))
    )
    return outcomes
