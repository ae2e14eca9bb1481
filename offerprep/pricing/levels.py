"""Relative supplier price levels, adjusted for product mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.joins import skew_join
from offerprep.plans.run import SourcingRun
from offerprep.pricing.quotes import SUPPLIER_BARCODE, get_latest_usd_prices
from offerprep.storage.folders import materialize, materialize_with_metrics, release


def fit_supplier_effects(
    observations: DataFrame, tolerance: float = 0.004, max_iterations: int = 1_000
) -> DataFrame:
    """Fit ``value`` as a supplier effect plus a barcode effect, with a unit ridge penalty on supplier effects.

    Only barcodes with multiple suppliers are used. After eliminating the barcode effects, the supplier
    effects solve (L + I) x = b, where L is the Laplacian of the graph of suppliers linked by shared
    barcodes. The solver is matrix-free: each matrix-vector product takes two joins over the
    observations. It uses the conjugate gradient method with a diagonal preconditioner, in the variant
    that needs one pass per iteration (Chronopoulos and Gear, 1989). The inverse of L + I is nonnegative
    and its rows sum to one, so the error in each effect is bounded by the maximum absolute residual,
    which is below ``tolerance`` at convergence.
    """
    barcode_stats = observations.groupBy("barcode").agg(
        F.expr("avg(value) AS usual"), F.expr("count(*) AS suppliers")
    )
    shared_observations = materialize(
        skew_join(observations, barcode_stats.filter("suppliers > 1"), "barcode")
    )
    edges = shared_observations.select(*SUPPLIER_BARCODE)
    state = shared_observations.groupBy("supplier_id").agg(
        F.expr("count(*) AS barcode_count"),
        F.expr("1 + sum(1 - 1 / suppliers) AS diagonal"),
        F.expr("sum(value - usual) AS residual"),
        *[
            F.lit(0.0).alias(name)
            for name in ("effect", "direction", "direction_image")
        ],
    )

    prev_rho, prev_alpha, prev_states = None, None, []
    for _ in range(max_iterations):
        state = state.withColumn("scaled", F.expr("residual / diagonal"))
        barcode_means = (
            skew_join(edges, state, "supplier_id")
            .groupBy("barcode")
            .agg(F.expr("avg(scaled) AS mean"))
        )
        supplier_sums = (
            skew_join(edges, barcode_means, "barcode")
            .groupBy("supplier_id")
            .agg(F.expr("sum(mean) AS pull"))
        )
        state, metrics = materialize_with_metrics(
            state.join(supplier_sums, "supplier_id").withColumn(
                "image", F.expr("(barcode_count + 1) * scaled - pull")
            ),
            worst=F.expr("max(abs(residual))"),
            weight=F.expr("sum(residual * scaled)"),
            curvature=F.expr("sum(image * scaled)"),
        )
        release(*prev_states)
        prev_states = [state]
        if (metrics["worst"] or 0) < tolerance:
            return state.select("supplier_id", "barcode_count", "effect")

        rho = metrics["weight"]
        beta = rho / prev_rho if prev_alpha else 0.0
        alpha = rho / (
            metrics["curvature"] - (beta * rho / prev_alpha if prev_alpha else 0.0)
        )
        prev_rho, prev_alpha = rho, alpha
        direction = F.col("scaled") + beta * F.col("direction")
        direction_image = F.col("image") + beta * F.col("direction_image")
        state = state.drop("pull").withColumns(
            {
                "direction": direction,
                "direction_image": direction_image,
                "effect": F.col("effect") + alpha * direction,
                "residual": F.col("residual") - alpha * direction_image,
            }
        )
    raise RuntimeError(
        f"The supplier effects did not settle in {max_iterations} iterations."
    )


def supplier_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each supplier's price level from their latest prices; 1.1 means 10% above the baseline."""
    prices = get_latest_usd_prices(SourcingRun.standard(spark, data_dir)).filter(
        "price_usd > 0"
    )
    effects = fit_supplier_effects(
        materialize(prices.selectExpr(*SUPPLIER_BARCODE, "ln(price_usd) AS value"))
    )
    return effects.selectExpr(
        "supplier_id", "barcode_count", "exp(effect) AS price_level"
    )
