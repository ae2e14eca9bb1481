"""Audits of brand restrictions: missed matches and opportunity cost."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import fold, words
from offerprep.operators.joins import skew_join
from offerprep.operators.offers import filter_min_stock, filter_valid_barcodes
from offerprep.operators.tuning import broadcast_if_small, pushdown_barrier
from offerprep.plans.run import SourcingRun
from offerprep.storage.folders import materialize


def restriction_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restricted-brand lines that exact matching misses.

    The reason is 'list_spelling' if the restriction entry matches only after normalization,
    'in_description' if the description contains its words, or 'near_spelling' at edit distance 1.
    To avoid a cross join, lines and entries are joined on blocking keys that any match must share.
    """
    run = SourcingRun.standard(spark, data_dir)
    length = F.length("restricted_brand")
    restriction_blocking_keys = F.concat(
        F.slice("entry_words", 1, 1),
        *[
            _prefix_and_suffix("restricted_brand", length + delta)
            for delta in (-1, 0, 1)
        ]
    )
    restrictions = (
        broadcast_if_small(run.inputs["restricted_brands"])
        .select(fold("brand").alias("restricted_brand"))
        .dropna()
        .distinct()
        .withColumn("entry_words", words("restricted_brand"))
        .select(
            "restricted_brand",
            _padded_phrase("entry_words").alias("phrase"),
            F.explode(restriction_blocking_keys).alias("clue"),
        )
    )
    line_blocking_keys = F.concat(
        F.array_distinct("line_words"),
        _prefix_and_suffix("brand_key", F.length("brand_key")),
    )
    lines = (
        run.flagged_lines.filter("NOT restricted")
        .withColumn("line_words", words(F.coalesce("description", F.lit(""))))
        .select(
            "offer_id",
            "row_pos",
            "brand_key",
            "line_words",
            F.explode(line_blocking_keys).alias("clue"),
        )
    )
    reason = (
        F.when(F.expr("brand_key = restricted_brand"), "list_spelling")
        .when(F.contains(_padded_phrase("line_words"), "phrase"), "in_description")
        .when(F.levenshtein("brand_key", "restricted_brand", 1) == 1, "near_spelling")
    )
    matches = (
        skew_join(lines, restrictions, "clue")
        .withColumn("reason", pushdown_barrier(reason))
        .filter("reason IS NOT NULL")
    )
    exemptions = run.offer_settings.select(
        "offer_id", F.explode("allowed_brands").alias("brand")
    )
    allowed = exemptions.select("offer_id", fold("brand").alias("restricted_brand"))
    misses = skew_join(matches, allowed, ["offer_id", "restricted_brand"], "left_anti")
    return misses.select("offer_id", "row_pos", "restricted_brand", "reason").distinct()


def restricted_brand_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sellable listings excluded by each brand restriction, to prioritize exemption requests."""
    run = SourcingRun.standard(spark, data_dir)
    restricted_lines = filter_min_stock(
        filter_valid_barcodes(run.flagged_lines.filter("restricted")),
        run.options.min_stock,
    )
    suppliers = run.inputs["offer_files"].select("offer_id", "supplier_id")
    line_counts = materialize(
        skew_join(restricted_lines, suppliers, "offer_id")
        .groupBy("brand_key", "supplier_id", "barcode")
        .count()
    )

    sellable = skew_join(
        run.listing_index, run.sellable_market.select("asin").distinct(), "asin"
    )
    asin_counts = (
        skew_join(
            line_counts.select("brand_key", "barcode").distinct(),
            sellable.select("barcode", "asin"),
            "barcode",
        )
        .groupBy("brand_key")
        .agg(F.expr("count(DISTINCT asin) AS sellable_asins"))
    )
    brand_totals = line_counts.groupBy("brand_key").agg(
        F.expr("sum(count) AS line_count"),
        F.expr("count(DISTINCT supplier_id) AS supplier_count"),
        F.expr("count(DISTINCT barcode) AS barcode_count"),
    )
    return brand_totals.join(asin_counts, "brand_key", "left").fillna(
        {"sellable_asins": 0}
    )


def _prefix_and_suffix(text_col: str, length: Column) -> Column:
    """Build prefix and suffix blocking keys for the given length. A single edit leaves at least one half intact."""
    half = F.floor(length / 2).cast("int")
    return F.array(
        F.concat(length, F.lit("<"), F.left(text_col, half)),
        F.concat(length, F.lit(">"), F.right(text_col, half)),
    )


def _padded_phrase(words_col: str) -> Column:
    """Join and pad the words with spaces for whole-word matching. Return null if there are no words."""
    return F.when(
        F.size(words_col) > 0,
        F.concat(F.lit(" "), F.array_join(words_col, " "), F.lit(" ")),
    )
