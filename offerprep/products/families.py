"""Graph analysis of barcodes and listings linked through the catalog and the lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.graph import find_nearest_seeds, with_connected_components
from offerprep.operators.joins import skew_join, stack
from offerprep.operators.lookup import explode_barcodes
from offerprep.plans.run import SourcingRun


def build_barcode_links(run: SourcingRun) -> DataFrame:
    """Return distinct ASIN (``node``) to barcode (``hub``) edges from the catalog and lookup, prohibited or not."""
    edges = stack(
        run.catalog,
        explode_barcodes(run.inputs["lookup_listings"]).select("barcode", "asin"),
    )
    return (
        edges.selectExpr("asin AS node", "barcode AS hub")
        .filter("node IS NOT NULL AND hub IS NOT NULL")
        .distinct()
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group barcodes into connected components by shared listings, each identified by its smallest barcode."""
    edges = with_connected_components(
        build_barcode_links(SourcingRun.standard(spark, data_dir))
    )
    # Count each listing only at its anchor barcode to avoid double counting.
    members = edges.groupBy("hub", "component").agg(
        F.expr("count_if(hub = anchor) AS listings")
    )
    sizes = members.groupBy("component").agg(
        F.expr("count(*) AS barcode_count"), F.expr("sum(listings) AS asin_count")
    )
    return skew_join(members, sizes, "component").selectExpr(
        "hub AS barcode", "component AS family_barcode", "barcode_count", "asin_count"
    )


def prohibition_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listings for compliance checks by shared-barcode hops to the nearest prohibited listing."""
    run = SourcingRun.standard(spark, data_dir)
    prohibited_asins = run.catalog.filter(
        "prohibited = 1 AND asin IS NOT NULL"
    ).selectExpr("asin AS node")
    return find_nearest_seeds(build_barcode_links(run), prohibited_asins).toDF(
        "asin", "hops", "nearest_prohibited"
    )
