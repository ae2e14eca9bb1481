"""Change and duplicate detection across a supplier's price lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.digests import content_digest
from offerprep.operators.joins import skew_join
from offerprep.operators.offers import filter_valid_barcodes
from offerprep.operators.sequences import OrderedGroups, next_value, previous
from offerprep.plans.run import SourcingRun
from offerprep.pricing.quotes import OFFER_ORDER
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize

_TYPED_CELLS = ("barcode", "description", "price", "qnty", "brand", "lot", "notes")


def offer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the barcodes added, removed or repriced in each offer since the supplier's previous offer."""
    run = SourcingRun.standard(spark, data_dir)
    offers = run.inputs["offer_files"].select("supplier_id", *OFFER_ORDER)
    adjacent_offers = OrderedGroups(offers, ["supplier_id"], OFFER_ORDER).annotate(
        offers, before=previous("offer_id"), after=next_value("offer_id")
    )
    # Emit each line as the new side of one diff and the old side of the next to compute both in one pass.
    diff_rows = skew_join(
        filter_valid_barcodes(run.parsed_lines), adjacent_offers, "offer_id"
    ).selectExpr(
        "barcode",
        "price",
        "stack(2, offer_id, before, true, after, offer_id, false) AS (later, earlier, is_new)",
    )
    compared = (
        diff_rows.dropna(subset=["later", "earlier"])
        .groupBy("later", "barcode", "earlier")
        .agg(
            F.expr(
                "CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'repriced' ELSE 'removed' END"
            ).alias("change_kind"),
            F.expr("min(price) FILTER (WHERE NOT is_new) AS old_price"),
            F.expr("min(price) FILTER (WHERE is_new) AS new_price"),
        )
    )
    changes = compared.filter(
        "change_kind != 'repriced' OR old_price IS DISTINCT FROM new_price"
    )
    return changes.withColumnsRenamed(
        {"later": "offer_id", "earlier": "previous_offer_id"}
    )


def resent_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate offers from the same supplier by content hash, so they need not be reprocessed."""
    inputs = Inputs(spark, data_dir)
    digests = (
        inputs["offer_lines"]
        .groupBy("offer_id")
        .agg(
            F.expr("count(*) AS line_count"),
            content_digest(*_TYPED_CELLS).alias("digest"),
        )
    )
    offers = materialize(
        digests.join(
            inputs["offer_files"].select("supplier_id", *OFFER_ORDER), "offer_id"
        )
    )
    dedup_keys = ["supplier_id", "line_count", "digest"]
    originals = offers.groupBy(*dedup_keys).agg(
        F.min_by("offer_id", F.struct(*OFFER_ORDER)).alias("original_offer_id")
    )
    duplicates = skew_join(offers, originals, dedup_keys).filter(
        "offer_id != original_offer_id"
    )
    return duplicates.select(
        "offer_id", "supplier_id", "original_offer_id", "line_count"
    )
