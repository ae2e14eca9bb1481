"""Classification of sheet columns by their cell values, for headers with no matching alias."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.text import (
    nullify_null_words,
    null_if_empty,
    strip,
    string_array_literal,
)
from offerprep.learning.models import feature_vector, train
from offerprep.operators.headers import (
    FIELDS,
    explode_header_columns,
    detect_sheet_layouts,
)
from offerprep.operators.joins import stack
from offerprep.operators.tuning import pushdown_barrier, repartition_small_scan
from offerprep.sources.inputs import Inputs
from offerprep.storage.folders import materialize, resolve_output_folder

ROLES = ("other", *FIELDS)

_COLUMN_KEY = ["sheet_id", "column_pos"]
_NUM_FOLDS = 3
# Each pattern yields one feature: the fraction of a column's non-empty cells that match it.
_CELL_PATTERNS = {
    "code": r"^[0-9]{8,14}(\.0)?$",
    "count": r"^[0-9]{1,4}\+?$",
    "open_ended": r"\+$",
    "amount": r"^\D?[0-9]{1,6}[.,][0-9]{1,2}\D{0,2}$",
    "has_digit": r"[0-9]",
    "has_letter": r"\p{L}",
    "capitalised": r"^\p{Lu}",
    "several_words": r"\S\s++\S",
}


def profile_columns(sheet_rows: DataFrame) -> DataFrame:
    """Compute summary statistics for each sheet column, excluding the header row."""
    rows = sheet_rows.filter("row_pos > 1").withColumn(
        "row_text", F.lower(F.concat_ws("|", "cells"))
    )
    raw_cells = rows.selectExpr(
        "sheet_id", "row_text", "posexplode(cells) AS (index, raw)"
    )
    cells = raw_cells.withColumn(
        "cell", pushdown_barrier(null_if_empty(strip(nullify_null_words("raw"))))
    )
    stats = [
        *[
            F.avg(F.col("cell").rlike(pattern).cast("int"))
            for pattern in _CELL_PATTERNS.values()
        ],
        F.expr("count(cell) / count(*)"),
        F.expr("avg(length(cell))"),
        F.expr("try_divide(approx_count_distinct(cell, 0.15), count(cell))"),
        # A brand is usually repeated in its row's description.
        F.expr(
            "avg(int(locate(lower(cell), row_text, instr(row_text, lower(cell)) + 1) > 0))"
        ),
    ]
    return cells.groupBy("sheet_id", F.expr("index + 1 AS column_pos")).agg(
        *[stat.alias(f"figure_{index}") for index, stat in enumerate(stats)]
    )


def build_column_features(inputs: Inputs) -> DataFrame:
    """Return one row per header cell, with its ``known_role`` and the ``features`` of its column's values.

    Columns from unusable sheets are flagged as ``held_out`` and excluded from training.
    """
    role = F.when(F.col("column_name").isin(*FIELDS), F.col("column_name")).otherwise(
        ROLES[0]
    )
    columns = explode_header_columns(
        detect_sheet_layouts(inputs["sheet_rows"], inputs["header_aliases"])
    ).select(
        *_COLUMN_KEY,
        "column_name",
        role.alias("known_role"),
        F.expr("sheet_status != 'ok' AS held_out"),
    )
    profiles = profile_columns(
        repartition_small_scan(inputs["sheet_rows"], "sheet_id", "row_pos")
    )
    features = [
        F.zeroifnull(name) for name in profiles.columns if name not in _COLUMN_KEY
    ]
    return materialize(columns.join(profiles, _COLUMN_KEY, "left")).withColumn(
        "features", feature_vector(*features)
    )


def predict_roles(
    columns: DataFrame, examples: DataFrame, model_path: str
) -> DataFrame:
    """Train a classifier on ``examples`` and use it to add ``predicted_role`` to ``columns``."""
    roles = string_array_literal(ROLES)
    labelled = examples.filter("NOT held_out").withColumn(
        "label", F.array_position(roles, F.col("known_role")) - 1
    )
    forest = RandomForestClassifier(
        numTrees=16, maxDepth=7, featureSubsetStrategy="0.5", seed=0
    )
    model = train(forest, labelled, _COLUMN_KEY, model_path)
    scored = (
        model.transform(columns)
        if model
        else columns.withColumn("prediction", F.lit(0))
    )
    return scored.withColumn(
        "predicted_role", F.get(roles, F.col("prediction").cast("int"))
    )


def learn_column_roles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each column's role from its values alone, training on sheets with recognised headers."""
    columns = build_column_features(Inputs(spark, data_dir))
    scored = predict_roles(
        columns,
        columns,
        resolve_output_folder(spark, out_dir, "column_roles") + "/model",
    )
    return scored.select(*_COLUMN_KEY, "known_role", "held_out", "predicted_role")


def suggest_header_aliases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest an alias for each unknown header when most of its columns are classified as the same known field.

    Unknown headers are labelled 'other', so a model trained on them would just reproduce that label. To
    avoid this leakage, headers are split into folds and each fold is scored by a model trained without it.
    """
    columns = build_column_features(Inputs(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir, "header_aliases")
    fold = F.when(
        ~F.col("column_name").isin(*FIELDS),
        F.pmod(F.xxhash64("column_name"), _NUM_FOLDS),
    )
    predictions = stack(
        *[
            predict_roles(
                columns.filter(fold == fold_id),
                columns.filter(~fold.eqNullSafe(fold_id)),
                f"{folder}/model{fold_id}",
            )
            for fold_id in range(_NUM_FOLDS)
        ]
    )
    votes = [
        F.struct(
            F.count_if(F.col("predicted_role") == field).alias("agreeing"),
            F.lit(field).alias("field_name"),
        )
        for field in FIELDS
    ]
    candidates = predictions.groupBy("column_name").agg(
        F.count("*").alias("seen"), F.greatest(*votes).alias("best")
    )
    return candidates.filter("2 * best.agreeing > seen").selectExpr(
        "column_name AS header_text",
        "best.field_name",
        "seen AS column_count",
        "best.agreeing AS agreeing_columns",
    )
