"""Supplier segmentation by brand mix, and supplier recommendations for products."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerprep.functions.text import fold
from offerprep.learning.models import training_set
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.listings import permitted_listings
from offerprep.operators.sequences import (
    with_global_measures,
    row_number,
    top_per_group,
)
from offerprep.plans.run import SourcingRun
from offerprep.products.matching import assortments
from offerprep.storage.folders import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    save_table,
)

_SEEDS = 20
# Smoothing strength: the product count at which a supplier's own data and its segment prior have equal weight.
_SEGMENT_WEIGHT = 300
# Weight of in-segment products relative to other segments' products, which give every brand a nonzero prior.
_HOME_WEIGHT = 100
_ANY_BRAND = ""


def map_barcodes_to_brands(catalog: DataFrame) -> DataFrame:
    """Map each barcode to the normalised brand of its first catalog row that has one."""
    branded = catalog.select(
        "barcode", "catalog_row", fold("brand").alias("brand")
    ).dropna()
    return branded.groupBy("barcode").agg(F.expr("min_by(brand, catalog_row) AS brand"))


def build_brand_profiles(supplier_barcodes: DataFrame, brands: DataFrame) -> DataFrame:
    """Count ``barcodes`` per supplier and brand, with their ``share`` of the supplier's total ``barcode_count``."""
    counts = (
        skew_join(supplier_barcodes, brands, "barcode")
        .groupBy("supplier_id", "brand")
        .agg(F.expr("count(*) AS barcodes"))
    )
    counts = materialize(counts)
    totals = counts.groupBy("supplier_id").agg(F.expr("sum(barcodes) AS barcode_count"))
    return materialize(
        skew_join(counts, totals, "supplier_id").withColumn(
            "share", F.expr("barcodes / barcode_count")
        )
    )


def segment_suppliers(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each supplier a k-means ``segment``. No segment is empty, given enough distinct profiles."""
    brand_index, metrics = materialize_with_metrics(
        with_global_measures(
            profiles.select("brand").distinct(), ["brand"], place=row_number()
        ),
        brands=F.count("*"),
    )
    num_features = max(1, metrics["brands"])
    entries = skew_join(profiles, brand_index, "brand").withColumn(
        "place", F.expr("int(place - 1)")
    )
    brand_mix = F.expr("sort_array(collect_list(struct(place, share))) AS mix")
    suppliers = materialize(
        entries.groupBy("supplier_id", "barcode_count").agg(brand_mix)
    )
    # A JSON round trip is the only way to build a sparse vector without leaving the JVM.
    sparse = F.expr(
        f"named_struct('v', struct(0 AS type, {num_features} AS size, mix.place AS indices, mix.share AS values))"
    )
    features = F.from_json(F.to_json(sparse), StructType().add("v", VectorUDT()))["v"]

    with training_set(
        suppliers.groupBy("mix").count().withColumn("features", features), ["mix"]
    ) as (train_df, num_profiles):
        if not num_profiles:
            return suppliers.selectExpr("supplier_id", "barcode_count", "0 AS segment")
        # Use random initialisation instead of k-means|| so that small outlier suppliers do not each get a segment.
        kmeans = KMeans(
            k=num_segments, initMode="random", weightCol="count", maxIter=100, tol=1e-6
        )
        for seed in range(_SEEDS):
            predictions = (
                kmeans.setSeed(seed)
                .fit(train_df)
                .transform(suppliers.withColumn("features", features))
            )
            assignments, metrics = materialize_with_metrics(
                predictions.selectExpr(
                    "supplier_id", "barcode_count", "prediction AS segment"
                ),
                used=F.size(F.collect_set("segment")),
            )
            if metrics["used"] == min(num_segments, num_profiles):
                return assignments
    raise RuntimeError(f"Each of {_SEEDS} starts left a segment empty.")


def compute_segment_centroids(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each brand's ``mean_share`` across the suppliers in each segment."""
    segmented = skew_join(
        profiles, assignments.select("supplier_id", "segment"), "supplier_id"
    )
    share_sums = segmented.groupBy("segment", "brand").agg(
        F.expr("sum(share) AS shares")
    )
    return skew_join(
        share_sums, assignments.groupBy("segment").count(), "segment"
    ).selectExpr("segment", "brand", "shares / count AS mean_share")


def rank_suppliers_by_brand(
    profiles: DataFrame, assignments: DataFrame, num_segments: int, top_n: int
) -> DataFrame:
    """Return the top suppliers per brand by expected product count, with their rank in ``place``.

    A supplier's brand share is smoothed towards its segment's, more strongly for suppliers with few
    products. Within a segment, suppliers that do not carry a brand therefore always rank by size,
    so scoring only the largest ones and the brand's existing suppliers is equivalent to scoring all.
    """
    segmented = materialize(
        skew_join(profiles, assignments.select("supplier_id", "segment"), "supplier_id")
    )
    weighted_count = F.sum(
        F.col("barcodes")
        * F.when(F.expr("segment = origin"), _HOME_WEIGHT).otherwise(1)
    )
    brand_counts = (
        segmented.groupBy(F.col("segment").alias("origin"), "brand")
        .agg(F.expr("sum(barcodes) AS barcodes"))
        .withColumn("segment", F.explode(F.lit(list(range(num_segments)))))
    )
    priors = skew_join(
        brand_counts.groupBy("segment", "brand").agg(weighted_count.alias("pooled")),
        brand_counts.groupBy("segment").agg(weighted_count.alias("pool")),
        "segment",
    )
    largest = top_per_group(
        assignments, ["segment"], [F.desc("barcode_count"), "supplier_id"], top_n
    ).drop("place")
    candidates = (
        stack(
            segmented, skew_join(priors.select("segment", "brand"), largest, "segment")
        )
        .groupBy("brand", "supplier_id", "segment", "barcode_count")
        .agg(F.expr("coalesce(sum(barcodes), 0) AS carried_barcodes"))
    )
    smoothed_share = f"(carried_barcodes + {_SEGMENT_WEIGHT} * pooled / pool) / (barcode_count + {_SEGMENT_WEIGHT})"
    scored = skew_join(candidates, priors, ["segment", "brand"]).withColumn(
        "score", F.expr(f"barcode_count * {smoothed_share}")
    )
    fallback = largest.withColumns(
        {"brand": F.lit(_ANY_BRAND), "carried_barcodes": F.lit(0), "score": F.lit(0.0)}
    )
    order_by = [F.desc("score"), F.desc("barcode_count"), "supplier_id"]
    top_suppliers = top_per_group(stack(scored, fallback), ["brand"], order_by, top_n)
    return top_suppliers.select(
        "brand", "place", "supplier_id", "score", "carried_barcodes"
    )


def supplier_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_segments: int = 6,
) -> DataFrame:
    """Cluster suppliers by brand mix to identify alternatives, and save each segment's centroid."""
    run = SourcingRun.standard(spark, data_dir)
    profiles = build_brand_profiles(
        assortments(run), map_barcodes_to_brands(run.catalog)
    )
    assignments = segment_suppliers(profiles, num_segments)
    save_table(
        compute_segment_centroids(profiles, assignments),
        resolve_output_folder(spark, out_dir, "supplier_segments") + "/profiles",
    )
    return assignments


def suggest_suppliers(
    spark: SparkSession, data_dir: str, top_n: int = 5, num_segments: int = 6
) -> DataFrame:
    """Recommend suppliers for each permitted, well-selling catalog product that has no offers.

    ``score`` is the number of the brand's products that the supplier is expected to carry, and
    ``carried_barcodes`` is the number it has offered. If the brand is missing or no supplier
    carries it, fall back to the suppliers with the largest assortments, with a score of zero.
    """
    run = SourcingRun.standard(spark, data_dir)
    supplier_barcodes = materialize(assortments(run))
    brands = materialize(map_barcodes_to_brands(run.catalog))
    profiles = build_brand_profiles(supplier_barcodes, brands)
    suggestions = rank_suppliers_by_brand(
        profiles, segment_suppliers(profiles, num_segments), num_segments, top_n
    )

    best_ranks = run.sellable_market.groupBy("asin").agg(
        F.expr("min(rank_avg30) AS rank")
    )
    products = (
        skew_join(permitted_listings(run.catalog), best_ranks, "asin")
        .groupBy("barcode")
        .agg(F.expr("min_by(asin, struct(rank, asin)) AS asin"))
    )
    unsourced = products.join(
        supplier_barcodes.select("barcode").distinct(), "barcode", "left_anti"
    ).join(brands, "barcode", "left")
    carried_brands = profiles.selectExpr("brand", "brand AS asked_for").distinct()
    with_join_key = skew_join(unsourced, carried_brands, "brand", "left").fillna(
        {"asked_for": _ANY_BRAND}
    )
    return skew_join(
        with_join_key, suggestions.withColumnRenamed("brand", "asked_for"), "asked_for"
    ).select(
        "barcode", "asin", "brand", "place", "supplier_id", "score", "carried_barcodes"
    )
