from collections import defaultdict

import numpy as np
import pytest

from offerprep.definitions import build_query
from offerprep.pricing.levels import fit_supplier_effects, supplier_price_levels
from offerprep.summaries.sketches import approx_assortment_sizes, approx_price_quantiles
from tests.comparison import run_sql
from tests.tables import collect_sorted_rows, write_tables


def run_sql_as_tuples(query, data_dir):
    return [tuple(row.values()) for row in run_sql(query, data_dir).to_pylist()]


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """One offer with more distinct barcodes and prices than a sketch can represent exactly."""
    lines = [
        (1, row, str(10**12 + row), "Alba", f"{row * 7919 % 60_000}.25")
        for row in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        offer_files=[{"offer_id": 1, "currency": "USD"}],
        offer_lines=lines,
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "wide_dir"])
def sketched_dir(request):
    return request.getfixturevalue(request.param)


def test_assortment_sizes_are_within_five_percent(spark, sketched_dir):
    exact = run_sql_as_tuples(
        f"""SELECT supplier_id, date_trunc('month', sent_at)::DATE AS sent_month, count(*), count(DISTINCT barcode)
            FROM ({build_query("filter_valid_barcodes")}) JOIN offer_files USING (offer_id)
            GROUP BY CUBE (supplier_id, sent_month)""",
        sketched_dir,
    )
    estimated = {
        row[1:3]: row for row in approx_assortment_sizes(spark, sketched_dir).collect()
    }
    assert len(estimated) == len(exact)
    for supplier, month, line_count, barcode_count in exact:
        row = estimated[supplier, month]
        assert row.grain == (
            "_".join(
                ["supplier"] * (supplier is not None) + ["month"] * (month is not None)
            )
            or "all"
        )
        assert row.line_count == line_count and abs(
            row.barcode_estimate - barcode_count
        ) <= max(2, 0.05 * barcode_count)


def test_price_quantiles_are_observed_values_within_rank_error(spark, sketched_dir):
    groups = run_sql_as_tuples(
        f"""SELECT brand_key, currency, list(price ORDER BY price)
            FROM ({build_query("judged_lines")}) JOIN offer_files USING (offer_id)
            WHERE price > 0 AND brand_key IS NOT NULL AND currency IS NOT NULL GROUP BY ALL""",
        sketched_dir,
    )
    estimated = {
        row[:2]: row for row in approx_price_quantiles(spark, sketched_dir).collect()
    }
    assert len(estimated) == len(groups)
    for brand, currency, prices in groups:
        row, count = estimated[brand, currency], len(prices)
        assert (row.line_count, row.min_price, row.max_price) == (
            count,
            prices[0],
            prices[-1],
        )
        for quantile, estimate in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )


def solve_least_squares(observations: list[tuple]) -> dict[int, tuple[int, float]]:
    """Return each supplier's observation count and effect, using ridge regression on the full design matrix."""
    by_barcode = defaultdict(list)
    for supplier, barcode, value in observations:
        by_barcode[barcode].append((supplier, value))
    shared_products = [group for group in by_barcode.values() if len(group) > 1]
    rows = [
        (supplier, product, value)
        for product, group in enumerate(shared_products)
        for supplier, value in group
    ]
    suppliers = sorted({row[0] for row in rows})
    design = np.zeros((len(rows), len(suppliers) + len(shared_products)))
    for index, (supplier, product, _) in enumerate(rows):
        design[index, [suppliers.index(supplier), len(suppliers) + product]] = 1
    ridge = np.eye(len(suppliers), design.shape[1])
    effects = np.linalg.lstsq(
        np.vstack([design, ridge]), [row[2] for row in rows] + [0] * len(suppliers)
    )[0]
    return {
        supplier: (design[:, column].sum(), effects[column])
        for column, supplier in enumerate(suppliers)
    }


def test_price_levels_are_within_one_percent_of_least_squares_solution(spark, data_dir):
    log_prices = run_sql_as_tuples(
        f"SELECT supplier_id, barcode, ln(price_usd) FROM ({build_query('dollar_prices')}) WHERE price_usd > 0",
        data_dir,
    )
    assert collect_sorted_rows(supplier_price_levels(spark, data_dir)) == [
        (supplier, count, pytest.approx(np.exp(effect), rel=0.01))
        for supplier, (count, effect) in solve_least_squares(log_prices).items()
    ]


def test_effects_converge_for_sparsely_connected_suppliers(spark):
    groups = [
        (supplier, 1_000 * (supplier // 2) + n, supplier * 0.1)
        for supplier in range(6)
        for n in range(150)
    ]
    observations = [*groups, (1, -1, 0.0), (2, -1, 5.0), (9, -2, 1.0)]
    effects = fit_supplier_effects(
        spark.createDataFrame(
            observations, "supplier_id long, barcode long, value double"
        )
    )
    assert collect_sorted_rows(effects) == [
        (supplier, count, pytest.approx(effect, abs=0.004))
        for supplier, (count, effect) in solve_least_squares(observations).items()
    ]
