"""Models that estimate fees, selling prices and sales ranks not available in the exports."""

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.market import sells_well
from offerprep.learning.models import feature_vector, train
from offerprep.operators.market import SNAPSHOT_ORDER, clean_market
from offerprep.operators.sequences import OrderedGroups, first_per_group, next_value
from offerprep.options import MAX_RANK
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize, resolve_output_folder

# Data exported before these cutoffs is used for training; the rest is held out for testing.
FEE_TRAINING_CUTOFF = datetime(2026, 6, 29, tzinfo=timezone.utc)
HISTORY_TRAINING_CUTOFF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def learn_missing_fees(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = FEE_TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate each catalog listing's fulfilment fee from its weight, size and type.

    Fees are tiered, which suits a decision tree. ``fold`` is 'train', 'test', or 'unknown' for
    listings whose export has no fee.
    """
    run = SourcingRun.standard(spark, data_dir)
    products = run.catalog.select(
        "asin", "catalog_row", "size_ml", "product_type", "weight_g"
    )
    fold = (
        F.when(F.count("fba_fee") == 0, "unknown")
        .when(F.max("exported_at") >= cutoff, "test")
        .otherwise("train")
    )
    fees = run.market.groupBy("asin").agg(
        fold.alias("fold"), F.min("fba_fee").alias("known_fee")
    )
    # Tree splits can isolate missing values and individual product types, so any numeric encoding works.
    features = feature_vector(
        F.expr("coalesce(weight_g, -1)"),
        F.expr("coalesce(size_ml, -1)"),
        F.hash("product_type"),
    )
    dataset = materialize(
        first_per_group(products, ["asin"], ["catalog_row"]).join(fees, "asin")
    ).withColumns({"features": features, "label": F.col("known_fee").cast("double")})

    tree = DecisionTreeRegressor(maxDepth=8, maxBins=128, minInstancesPerNode=4, seed=0)
    model = train(
        tree,
        dataset.filter("fold = 'train'"),
        ["asin"],
        resolve_output_folder(spark, out_dir, "fees") + "/model",
    )
    if model is None:
        return dataset.selectExpr(*fees.columns, "double(NULL) AS predicted_fee")
    return model.transform(dataset).selectExpr(
        *fees.columns, "greatest(prediction, 0D) AS predicted_fee"
    )


def forecast_buy_box(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = HISTORY_TRAINING_CUTOFF,
) -> DataFrame:
    """Forecast each listing's next selling price with a mean reversion model."""
    history = clean_market(Inputs(spark, data_dir)["market_history"]).filter(
        "bb_current > 0"
    )
    snapshots = _with_next_snapshot(
        history, ["bb_current", "bb_avg30", "bb_avg90"], next_price=F.col("bb_current")
    )

    def log_price_ratio(price_column: str) -> Column:
        """Return the log ratio to the current price (zero if missing), clipped so outliers cannot distort the fit."""
        return _clip_log_ratio(
            F.expr(f"coalesce(ln({price_column}) - ln(bb_current), 0)")
        )

    features = feature_vector(log_price_ratio("bb_avg30"), log_price_ratio("bb_avg90"))
    dataset = snapshots.withColumns(
        {"features": features, "label": log_price_ratio("next_price")}
    )
    path = resolve_output_folder(spark, out_dir, "buy_box_forecast") + "/model"
    model = train(
        LinearRegression(regParam=1e-4),
        dataset.filter(F.col("next_at") < cutoff),
        ["snapshot_id"],
        path,
    )

    test_set = dataset.filter(F.col("exported_at") >= cutoff)
    scored = (
        model.transform(test_set)
        if model
        else test_set.withColumn("prediction", F.lit(0.0))
    )
    forecast = F.col("bb_current") * F.exp(_clip_log_ratio(F.col("prediction")))
    return scored.select(
        "snapshot_id",
        "asin",
        "bb_current",
        "next_price",
        forecast.alias("predicted_price"),
    )


def predict_rank_dropout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = HISTORY_TRAINING_CUTOFF,
) -> DataFrame:
    """Estimate the probability that a listing currently within the rank limit fails it in the next export."""
    rank_columns = ["rank_current", "rank_avg30"]
    history = clean_market(Inputs(spark, data_dir)["market_history"]).dropna(
        subset=rank_columns
    )
    log_rank_ratios = [
        F.ln(MAX_RANK / F.greatest(rank, F.lit(1.0))) for rank in rank_columns
    ]
    dataset = (
        _with_next_snapshot(history, rank_columns, dropped_out=~sells_well())
        .filter(sells_well())
        .withColumns(
            {
                "features": feature_vector(*log_rank_ratios),
                "label": F.col("dropped_out").cast("double"),
            }
        )
    )
    path = resolve_output_folder(spark, out_dir, "rank_dropout") + "/model"
    regression = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = train(
        regression, dataset.filter(F.col("next_at") < cutoff), ["snapshot_id"], path
    )

    test_set = dataset.filter(F.col("exported_at") >= cutoff)
    scored, risk = (
        (model.transform(test_set), vector_to_array("probability")[1])
        if model
        else (test_set, F.lit(0.5))
    )
    return scored.select("snapshot_id", "asin", "dropped_out", risk.alias("risk"))


def _with_next_snapshot(
    history: DataFrame, keep_columns: list[str], **values: Column
) -> DataFrame:
    """Deduplicate snapshots and add ``values`` and the export time (``next_at``) from each listing's next snapshot."""
    snapshots = history.select("asin", *SNAPSHOT_ORDER, *keep_columns).distinct()
    lead_columns = {
        name: next_value(value)
        for name, value in {**values, "next_at": "exported_at"}.items()
    }
    return materialize(
        OrderedGroups(history, ["asin"], SNAPSHOT_ORDER).annotate(
            snapshots, **lead_columns
        )
    )


def _clip_log_ratio(log_ratio: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), log_ratio))
