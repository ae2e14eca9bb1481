"""Brand classification for descriptions, trained on catalog product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import fold, tokens
from offerprep.operators.joins import skew_join
from offerprep.operators.tuning import repartition_small_scan
from offerprep.plans.run import SourcingRun
from offerprep.storage.folders import materialize, resolve_output_folder, save_table


def learn_brand_votes(product_names: DataFrame, min_share: float = 0.2) -> DataFrame:
    """Learn a weight (``votes``) for each token-brand pair from rows of ``text`` and ``brand``.

    The weight is based on the brand's share of the names containing the token, and is tripled if the
    token appears in all of the brand's names. Brand name tokens therefore outweigh product tokens, which
    act as a fallback when the brand is misspelt or missing. Generic tokens such as 'ml' fall below
    ``min_share`` for every brand. The model is a table, so the vocabulary and brands need not fit on one machine.
    """
    # Append an empty token to every name so the same aggregation also counts names per brand.
    brand_tokens = product_names.select(
        "brand", F.explode(F.array_append(tokens("text"), "")).alias("token")
    )
    pair_counts = materialize(brand_tokens.groupBy("token", "brand").count())
    brand_counts = pair_counts.filter("token = ''").selectExpr(
        "brand", "count AS brand_names"
    )
    token_counts = (
        pair_counts.filter("token != ''")
        .groupBy("token")
        .agg(F.expr("sum(count) AS token_names"))
    )
    informative_pairs = skew_join(pair_counts, token_counts, "token").filter(
        F.expr("count / token_names") >= min_share
    )
    # Use integer weights so sums are deterministic regardless of aggregation order.
    votes = "CAST(1000 * pow(count / (token_names + 0.5), 2) * (1 + 2 * count / brand_names) AS INT) AS votes"
    return skew_join(informative_pairs, brand_counts, "brand").selectExpr(
        "token", "brand", votes
    )


def predict_brands(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_brand``, the highest-scoring brand for each ``description``, or null if no tokens match."""
    keyed_lines = lines.withColumn("_text_id", F.unhex(F.sha2("description", 256)))
    descriptions = (
        lines.select("description")
        .distinct()
        .withColumn("_text_id", F.unhex(F.sha2("description", 256)))
    )
    token_votes = skew_join(
        descriptions.select(
            "_text_id", F.explode(tokens("description")).alias("token")
        ),
        model,
        "token",
    )
    brand_scores = token_votes.groupBy("_text_id", "brand").agg(
        F.expr("sum(votes) AS votes")
    )
    predictions = brand_scores.groupBy("_text_id").agg(
        F.expr("min_by(brand, struct(-votes, brand)) AS predicted_brand")
    )
    return skew_join(keyed_lines, predictions, "_text_id", "left").drop("_text_id")


def learn_line_brands(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each supplier line's catalog brand from its description and return it with the supplied brand."""
    run = SourcingRun.standard(spark, data_dir)
    product_names = run.catalog.select(
        F.col("sku").alias("text"), fold("brand").alias("brand")
    ).dropna()
    model = save_table(
        learn_brand_votes(product_names),
        resolve_output_folder(spark, out_dir, "line_brands") + "/model",
    )

    with_description = repartition_small_scan(
        run.inputs["offer_lines"], "offer_id", "row_pos"
    ).filter(F.col("description").rlike(r"(?U)\S"))
    lines = skew_join(
        with_description,
        run.inputs["offer_files"].select("offer_id", "has_brand"),
        "offer_id",
    )
    supplied_brand = F.when(F.col("has_brand"), fold("brand")).alias("supplied_brand")
    return predict_brands(lines, model).select(
        "offer_id", "row_pos", supplied_brand, "predicted_brand"
    )
