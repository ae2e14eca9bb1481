"""Tests that evaluate models on held-out data and compare their exactly computable outputs with reference SQL."""

import math
from collections import Counter, defaultdict
from statistics import fmean, median

import numpy as np
import pytest

from offerprep import SourcingRun
from offerprep.definitions import build_query, substitute_constants
from offerprep.learning import suppliers
from offerprep.learning.brands import learn_line_brands
from offerprep.learning.columns import ROLES, learn_column_roles, suggest_header_aliases
from offerprep.learning.market import (
    HISTORY_TRAINING_CUTOFF,
    forecast_buy_box,
    learn_missing_fees,
    predict_rank_dropout,
)
from offerprep.products.matching import assortments
from tests.comparison import assert_matches_sql, run_sql
from tests.tables import NEW_YEAR, read_table, collect_sorted_rows, write_tables

SNAPSHOT_WINDOW_SQL = "OVER (PARTITION BY asin ORDER BY exported_at, snapshot_id)"


def test_predicts_column_roles_in_held_out_sheets(
    spark, sample_dir, tmp_path, configure
):
    rows = collect_sorted_rows(learn_column_roles(spark, sample_dir, str(tmp_path)))
    hits = [
        actual == predicted
        for _, _, actual, held_out, predicted in rows
        if held_out and actual != "other"
    ]
    assert len(hits) >= 20 and fmean(hits) >= 0.9
    assert (tmp_path / "model" / "metadata").exists()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(learn_column_roles(spark, sample_dir)) == rows


def test_assigns_role_to_every_column(spark, awkward_dir):
    result_df = learn_column_roles(spark, awkward_dir)
    expected_sql = f"""
        SELECT sheet_id, column_pos, if(column_name IN {ROLES}, column_name, 'other') AS known_role,
            sheet_status <> 'ok' AS held_out
        FROM ({build_query("normalize_headers")})"""
    assert_matches_sql(
        result_df.where(result_df.predicted_role.isin(*ROLES)).drop("predicted_role"),
        expected_sql,
        awkward_dir,
    )


def test_suggests_held_out_header_aliases(spark, sample_dir, tmp_path):
    sheet_rows = read_table(sample_dir, "sheet_rows")
    aliases = {
        row["header_text"]: row["field_name"]
        for row in read_table(sample_dir, "header_aliases")
    }
    headers = {
        cell.lower().strip()
        for row in sheet_rows
        if row["row_pos"] == 1
        for cell in row["cells"]
        if cell
    }
    held_out = {
        header: aliases.pop(header) for header in sorted(headers & set(aliases))[::5]
    }
    data_dir = write_tables(
        tmp_path, sheet_rows=sheet_rows, header_aliases=list(aliases.items())
    )
    suggested = dict(
        collect_sorted_rows(
            suggest_header_aliases(spark, data_dir), "header_text", "field_name"
        )
    )
    assert (
        len(held_out) >= 5
        and fmean(suggested.get(header) == field for header, field in held_out.items())
        >= 0.8
    )
    assert "lot" in headers and "lot" not in suggested


def test_brand_model_outperforms_first_token_baseline(spark, sample_dir):
    labels = {
        row["brand"].lower().strip()
        for row in read_table(sample_dir, "catalog_listings")
        if row["brand"] and row["sku"]
    }
    baseline_rows = run_sql(
        build_query("brand_from_first_token"), sample_dir
    ).to_pylist()
    baseline_brands = {
        (row["offer_id"], row["row_pos"]): row["brand"] for row in baseline_rows
    }
    eval_rows = [
        row
        for row in learn_line_brands(spark, sample_dir).collect()
        if row.supplied_brand in labels
    ]
    accuracy = fmean(row.predicted_brand == row.supplied_brand for row in eval_rows)
    assert accuracy >= 0.9 and accuracy > fmean(
        baseline_brands[row[:2]] == row.supplied_brand for row in eval_rows
    )


def test_brand_prediction_covers_lines_with_descriptions_and_ignores_case(
    spark, tmp_path
):
    catalog = [
        {"catalog_row": 1, "sku": "ALBA ROSE 50ML", "brand": " Alba"},
        {"catalog_row": 2, "sku": "X", "brand": " "},
    ]
    descriptions = ["alba noir", "ALBA NOIR", "Albba Rose", "x", " ", None]
    lines = [
        (1, row_pos, None, text, None, None, "Corvo ")
        for row_pos, text in enumerate(descriptions)
    ] + [(2, 0, None, "Alba")]
    data_dir = write_tables(
        tmp_path,
        offer_files=[{"offer_id": 1, "has_brand": True}],
        offer_lines=lines,
        catalog_listings=catalog,
    )
    assert collect_sorted_rows(learn_line_brands(spark, data_dir)) == [
        (1, 0, "corvo", "alba"),
        (1, 1, "corvo", "alba"),
        (1, 2, "corvo", "alba"),
        (1, 3, "corvo", None),
    ]


def test_fee_model_outperforms_median_baseline(spark, sample_dir):
    rows = learn_missing_fees(spark, sample_dir).collect()
    median_fee = float(median(row.known_fee for row in rows if row.fold == "train"))
    held_out = [
        (float(row.known_fee), row.predicted_fee) for row in rows if row.fold == "test"
    ]
    assert fmean(abs(fee - predicted) for fee, predicted in held_out) <= 0.5 * fmean(
        abs(fee - median_fee) for fee, _ in held_out
    )


def test_assigns_fold_and_predicted_fee_to_every_listing(spark, awkward_dir):
    expected_sql = f"""
        SELECT asin, CASE WHEN count(fba_fee) = 0 THEN 'unknown' WHEN max(exported_at) >= '2026-06-29' THEN 'test'
            ELSE 'train' END AS fold, min(fba_fee) AS known_fee
        FROM ({build_query("market_rows")}) SEMI JOIN ({build_query("load_catalog")}) USING (asin) GROUP BY asin"""
    result_df = learn_missing_fees(spark, awkward_dir).where(
        "predicted_fee BETWEEN 0 AND 1e15"
    )
    assert_matches_sql(result_df.drop("predicted_fee"), expected_sql, awkward_dir)


def test_price_forecast_outperforms_naive_baseline(spark, sample_dir):
    rows = forecast_buy_box(spark, sample_dir).dropna().collect()
    forecast_error = fmean(
        abs(row.predicted_price / float(row.next_price) - 1) for row in rows
    )
    assert forecast_error <= 0.9 * fmean(
        abs(row.bb_current / row.next_price - 1) for row in rows
    )


def test_rank_dropout_model_meets_auc_threshold(spark, sample_dir):
    rows = predict_rank_dropout(spark, sample_dir).dropna().collect()
    positive_scores, negative_scores = (
        np.array([row.risk for row in rows if row.dropped_out == label])
        for label in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 >= 0.8


@pytest.mark.parametrize("job", [forecast_buy_box, predict_rank_dropout])
def test_future_snapshots_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job
):
    history = read_table(sample_dir, "market_history")
    truncated_dir = write_tables(
        tmp_path,
        market_history=[
            row
            for row in history
            if (row["exported_at"] - HISTORY_TRAINING_CUTOFF).days < 9
        ],
    )
    truncated_preds, full_preds = (
        {row[0]: row[-1] for row in job(spark, data_dir).collect()}
        for data_dir in (truncated_dir, sample_dir)
    )
    assert truncated_preds and truncated_preds == pytest.approx(
        {snapshot: full_preds[snapshot] for snapshot in truncated_preds}
    )


@pytest.mark.parametrize("earlier_snapshots", [0, 2])
def test_models_handle_minimal_or_empty_training_data(
    spark, tmp_path, earlier_snapshots
):
    timestamps = [NEW_YEAR] * earlier_snapshots + [HISTORY_TRAINING_CUTOFF]
    data_dir = write_tables(
        tmp_path,
        market_history=[
            (i, "B1", 0, -math.inf, 10, None, 0, None, ts)
            for i, ts in enumerate(timestamps)
        ],
        catalog_listings=[(1, None, "B1")],
        market_listings=[{"asin": "B1", "fba_fee": earlier_snapshots or None}],
        sheet_rows=[
            (1, 1, ["barcode", "description", "price"][: earlier_snapshots + 1])
        ],
    )
    assert collect_sorted_rows(
        forecast_buy_box(spark, data_dir), "predicted_price"
    ) == [(10,)]
    assert 0 <= predict_rank_dropout(spark, data_dir).first().risk <= 0.5
    assert learn_missing_fees(spark, data_dir).first().predicted_fee == (
        earlier_snapshots or None
    )
    assert learn_column_roles(spark, data_dir).first().predicted_role in ROLES


def brand_counts(data_dir):
    query = f"""
        WITH named AS (SELECT *, lower(trim(brand, $WHITE_SPACE)) AS label FROM ({build_query("load_catalog")})),
        brands AS (SELECT barcode, arg_min(label, catalog_row) AS label FROM named WHERE label <> '' GROUP BY barcode)
        SELECT DISTINCT supplier_id, barcode, label FROM ({build_query("judged_lines")}) JOIN brands USING (barcode)"""
    return (
        run_sql(substitute_constants(query), data_dir)
        .to_pandas()
        .groupby(["supplier_id", "label"])
        .size()
        .unstack(fill_value=0)
    )


def test_suppliers_are_assigned_to_nearest_centroid(spark, data_dir, tmp_path):
    counts = brand_counts(data_dir)
    rows = collect_sorted_rows(
        suppliers.supplier_segments(spark, data_dir, str(tmp_path))
    )
    assert [row[:2] for row in rows] == list(counts.sum(axis=1).items())

    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = np.array([row[2] for row in rows])
    centroids = profiles.groupby(segments).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        list(centroids.index) == list(range(6))
        and (distances.argmin(axis=1) == segments).all()
    )
    stored_shares = {
        row[:2]: row[2]
        for row in spark.read.parquet(str(tmp_path / "profiles")).collect()
    }
    assert stored_shares == pytest.approx(
        {key: share for key, share in centroids.stack().items() if share}
    )


def test_segments_are_independent_of_shuffle_config(spark, sample_dir, configure):
    expected = collect_sorted_rows(suppliers.supplier_segments(spark, sample_dir))
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        collect_sorted_rows(suppliers.supplier_segments(spark, sample_dir)) == expected
    )


def test_identical_profiles_share_segment_and_reduce_segment_count(spark, tmp_path):
    barcodes_by_supplier = {1: [1, 2], 2: [1, 2, 3, 4], 3: [1]}
    data_dir = write_tables(
        tmp_path,
        offer_files=[(supplier, supplier) for supplier in barcodes_by_supplier],
        offer_lines=[
            (supplier, code, str(code))
            for supplier, codes in barcodes_by_supplier.items()
            for code in codes
        ],
        catalog_listings=[
            {"catalog_row": code, "barcode": str(code), "brand": "ab"[code % 2]}
            for code in range(1, 5)
        ],
    )
    segment_1, segment_2, segment_3 = (
        row[2]
        for row in collect_sorted_rows(suppliers.supplier_segments(spark, data_dir))
    )
    assert segment_1 == segment_2 and {segment_1, segment_3} == {0, 1}


def test_supplier_suggestions_outperform_largest_supplier_baseline(spark, sample_dir):
    run = SourcingRun.standard(spark, sample_dir)
    assortments_df = assortments(run)
    brands_df = suppliers.map_barcodes_to_brands(run.catalog)
    profiles_df = suppliers.build_brand_profiles(
        assortments_df.where("pmod(hash(barcode), 4) != 0"), brands_df
    )
    segments_df = suppliers.segment_suppliers(profiles_df, 6)
    suggestions_by_brand = defaultdict(set)
    for row in suppliers.rank_suppliers_by_brand(
        profiles_df, segments_df, 6, 3
    ).collect():
        suggestions_by_brand[row.brand].add(row.supplier_id)

    held_out = (
        assortments_df.where("pmod(hash(barcode), 4) = 0")
        .join(brands_df, "barcode")
        .collect()
    )
    largest_suppliers = dict(
        Counter(
            dict(collect_sorted_rows(segments_df, "supplier_id", "barcode_count"))
        ).most_common(3)
    )
    hits = sum(
        row.supplier_id in (suggestions_by_brand[row.brand] or largest_suppliers)
        for row in held_out
    )
    assert hits > sum(row.supplier_id in largest_suppliers for row in held_out)


def test_suggests_five_suppliers_per_unoffered_sellable_barcode(spark, sample_dir):
    expected_sql = f"""
        SELECT DISTINCT barcode, 5::BIGINT AS count
        FROM ({build_query("barcode_listings")})
        SEMI JOIN ({build_query("screen_market")}) USING (asin)
        ANTI JOIN ({build_query("judged_lines")}) USING (barcode)
        WHERE origin = 'catalog'"""
    suggestions_df = (
        suppliers.suggest_suppliers(spark, sample_dir)
        .select("barcode", "supplier_id")
        .distinct()
    )
    assert (
        assert_matches_sql(
            suggestions_df.groupBy("barcode").count(), expected_sql, sample_dir
        )
        > 0
    )


def test_brand_features_do_not_collide_at_high_cardinality(spark):
    max_brand_index = 1 << 20
    profiles_df = spark.range(max_brand_index + 1).selectExpr(
        f"CASE id WHEN 0 THEN 1 WHEN {max_brand_index} THEN 2 ELSE 3 END AS supplier_id",
        "lpad(id, 7, '0') AS brand",
        f"if(supplier_id = 3, {max_brand_index - 1}, 1) AS barcode_count",
        "1 / barcode_count AS share",
    )
    assert (
        len(
            {
                row.segment
                for row in suppliers.segment_suppliers(profiles_df, 3).collect()
            }
        )
        == 3
    )
