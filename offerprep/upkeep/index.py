"""Precomputed index of listings and market values for every known barcode, reused across offers."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.functions.market import has_price_and_fee, sells_well
from offerprep.functions.text import column
from offerprep.operators.catalog import known_barcodes
from offerprep.operators.joins import filter_by_keys, skew_join, stack
from offerprep.operators.listings import (
    find_missing_barcodes,
    permitted_listings,
    union_listings,
)
from offerprep.operators.lookup import lookup_pairs
from offerprep.operators.market import (
    MARKET_VALUES,
    attach_market,
    clean_market,
    filter_sales_rank,
    filter_sellable,
    get_latest_snapshots,
)
from offerprep.options import Options
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import InputError, Inputs
from offerprep.storage.folders import (
    glob,
    materialize,
    resolve_output_folder,
    create_scratch_folder,
    scratch_scope,
)
from offerprep.storage.tables import (
    AppendTable,
    BucketedTable,
    KeyedTable,
    lookup_by_keys,
)

_BARCODE_ASIN_KEY = ["barcode", "asin"]
_OUTPUT_COLUMNS = (
    "barcode",
    "origin",
    "asin",
    "catalog_row",
    "sku",
    "size_ml",
    "gender",
    "product_type",
    "weight_g",
    "bb",
    "fba_fee",
)


class ListingIndex(BucketedTable):
    """Index with one row per barcode, permitted listing and sellable market row, bucketed by barcode.

    An unsellable listing has one row with null market values, and a catalog barcode with no permitted
    listing has one row with a null ``asin``, so the index also identifies barcodes that need no lookup.
    A rebuild is staged alongside the current index and swapped in only once complete.

    Later lookup and market exports are stored as deltas and merged on read, so the buckets are not
    rewritten. A rebuild uses only its own inputs and ignores earlier deltas.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "barcode")

    def rebuild(self, run: SourcingRun, market: DataFrame | None = None) -> None:
        """Rebuild from the run's catalog, lookup and market data, using its rank limit. Requires no offers.

        Pass cleaned ``market`` rows, such as the latest snapshots, to override the run's market data.
        """
        run.inputs.check(run.product_inputs)
        catalog_listings = skew_join(
            known_barcodes(run.catalog).dropna(),
            permitted_listings(run.catalog),
            "barcode",
            "left",
        )
        listings = union_listings(
            catalog_listings,
            run.not_in_catalog(run.lookup_pairs) if run.uses_lookup else None,
        )
        sellable = filter_sellable(
            run.market if market is None else market, run.loosest_rank
        )
        enriched = skew_join(
            listings, sellable.select("asin", *MARKET_VALUES), "asin", "left"
        )
        self.replace(enriched.withMetadata("bb", {"max_rank": run.loosest_rank}))

    def add_lookup(self, lookup: DataFrame, label: str) -> None:
        """Add a lookup export's listings for barcodes missing from the catalog. Idempotent by batch label.

        New listings inherit their ASIN's indexed market values, or have nulls until a market export includes it.
        """
        recovered_table, base_rows = self._recovered(), super().read()
        if recovered_table.has_batch(label):
            return
        with scratch_scope(self.spark):
            pairs = materialize(lookup_pairs(lookup))
            existing_pairs = materialize(
                self._stored_for(pairs).select(*_BARCODE_ASIN_KEY, "origin")
            )
            unmatched_pairs = find_missing_barcodes(
                pairs, existing_pairs.filter("origin = 'catalog'")
            )
            new_pairs = materialize(
                skew_join(
                    unmatched_pairs, existing_pairs, _BARCODE_ASIN_KEY, "left_anti"
                ).withColumn("origin", F.lit("lookup"))
            )
            enriched = skew_join(
                new_pairs,
                _get_market_rows(filter_by_keys(base_rows, new_pairs, "asin")),
                "asin",
                "left",
            )
            recovered_table.append(
                enriched.select(*recovered_table.schema.names), label
            )

    def apply_market(self, market: DataFrame, label: str) -> None:
        """Upsert market values for each ASIN in the export. Idempotent by batch label.

        Values are set to null for ASINs that are no longer sellable. ASINs absent from the export are unchanged.
        """
        exports_table = self._exports()
        if exports_table.has_batch(label):
            return
        with scratch_scope(self.spark):
            is_sellable = (sells_well(self.max_rank) & has_price_and_fee()).alias(
                "sells"
            )
            market_rows = materialize(
                clean_market(market).select("asin", *MARKET_VALUES, is_sellable)
            )
            exported_asins = market_rows.select("asin").distinct()
            exports_table.merge(
                skew_join(
                    exported_asins,
                    market_rows.filter("sells").drop("sells"),
                    "asin",
                    "left",
                ),
                label,
            )

    def unpriced_asins(self) -> DataFrame:
        """Return ASINs added by lookups without market values that are not yet in any applied market export."""
        recovered_asins = (
            self._recovered().read().filter("bb IS NULL").select("asin").distinct()
        )
        return recovered_asins.join(self._exports().read(), "asin", "left_anti")

    def read(self) -> DataFrame:
        return self._revalued(
            stack(super().read(), self._recovered().read()), self._exports()
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        return self._revalued(self._stored_for(keys_df), self._exports(), few=True)

    def release(self, after_seconds: float = 0) -> list[str]:
        """Run the base cleanup and return leftover paths, including earlier builds' deltas, which are never removed."""
        update_folders = glob(self.spark, f"{self.path}/updates/*")
        return super().release(after_seconds) + [
            folder for folder in update_folders if not folder.endswith(self._updates())
        ]

    @property
    def max_rank(self) -> int:
        """The sales rank limit used to filter the stored market rows."""
        return super().read().schema["bb"].metadata["max_rank"]

    def _updates(self) -> str:
        return f"/updates/{self._next_number() - 1}"

    def _recovered(self) -> AppendTable:
        schema = (
            super().read().select(*_BARCODE_ASIN_KEY, "origin", *MARKET_VALUES).schema
        )
        return AppendTable(
            self.spark,
            f"{self.path}{self._updates()}/recovered",
            schema,
            cluster_by=_BARCODE_ASIN_KEY,
        )

    def _exports(self) -> KeyedTable:
        """Return the market delta table: each exported ASIN's latest sellable rows, or one row with null values."""
        schema = super().read().select("asin", *MARKET_VALUES).schema
        return KeyedTable(
            self.spark, f"{self.path}{self._updates()}/market", ["asin"], schema
        )

    def _stored_for(self, keys_df: DataFrame) -> DataFrame:
        base_rows = lookup_by_keys(super().read(), keys_df, self.key)
        recovered_table = self._recovered()
        return (
            stack(base_rows, recovered_table.rows_for(keys_df))
            if recovered_table.exists()
            else base_rows
        )

    @staticmethod
    def _revalued(
        df: DataFrame, exports_table: KeyedTable, few: bool = False
    ) -> DataFrame:
        """Apply market deltas to ``df``. Set ``few`` for small inputs to prefilter the deltas to their ASINs."""
        if not exports_table.exists():
            return df
        market_deltas = exports_table.read()
        if few:
            df = materialize(df)
            market_deltas = materialize(filter_by_keys(market_deltas, df, "asin"))
        updated_rows = attach_market(
            df.drop(*MARKET_VALUES).dropDuplicates(_BARCODE_ASIN_KEY), market_deltas
        )
        return stack(
            skew_join(df, market_deltas, "asin", "left_anti"), updated_rows
        ).select(*map(column, df.columns))


class IndexedRun(SourcingRun):
    """A run that builds its report and worklists from a stored index, reading no catalog, lookup or market inputs.

    Its rank limits may be stricter than that of the index, but not looser.
    """

    def __init__(
        self,
        inputs: Inputs,
        index: ListingIndex,
        options: Options = Options(),
        own_options: bool = False,
    ) -> None:
        super().__init__(inputs, options, own_options)
        self.index = index
        if not index.exists():
            raise InputError(f"{index.path} holds no listing index.")
        if self.loosest_rank > index.max_rank:
            raise InputError(
                f"The index holds only ranks below {index.max_rank}; rebuild it for {self.loosest_rank}."
            )

    @property
    def product_inputs(self) -> list[str]:
        return []

    @cached_property
    def listing_index(self) -> DataFrame:
        return (
            self.index.read()
            .filter("asin IS NOT NULL")
            .drop(*MARKET_VALUES)
            .dropDuplicates(_BARCODE_ASIN_KEY)
        )

    @cached_property
    def sellable_listings(self) -> DataFrame:
        return filter_sales_rank(self.index.read(), self.loosest_rank)

    def sellable_listings_of(self, offer_rows: DataFrame) -> DataFrame:
        return filter_sales_rank(self.index.rows_for(offer_rows), self.loosest_rank)

    def not_in_catalog(self, df: DataFrame) -> DataFrame:
        materialized_df = materialize(df)
        return find_missing_barcodes(
            materialized_df,
            self.index.rows_for(materialized_df).filter("origin = 'catalog'"),
        )


def open_run(
    inputs: Inputs,
    options: Options = Options(),
    own_options: bool = False,
    index: ListingIndex | None = None,
) -> SourcingRun:
    """Create a run backed by ``index`` if given, otherwise by the catalog, lookup and market inputs."""
    return (
        IndexedRun(inputs, index, options, own_options)
        if index
        else SourcingRun(inputs, options, own_options)
    )


def ensure_indexed(run: SourcingRun) -> IndexedRun:
    """Return the run if already indexed, otherwise an equivalent run on a temporary, application-scoped index."""
    if isinstance(run, IndexedRun):
        return run
    index = ListingIndex(run.inputs.spark, create_scratch_folder(run.inputs.spark))
    index.rebuild(run)
    return IndexedRun(run.inputs, index, run.options, run.own_options)


def build_listing_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index every known barcode's permitted listings and market values for fast single-offer queries."""
    index = ListingIndex(
        spark, resolve_output_folder(spark, out_dir, "listing_index") + "/index"
    )
    index.rebuild(SourcingRun.standard(spark, data_dir))
    return index.read().select(*_OUTPUT_COLUMNS)


def update_listing_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an index from the catalog and latest snapshots, then apply the lookup and current market exports."""
    index = ListingIndex(
        spark, resolve_output_folder(spark, out_dir, "updated_index") + "/index"
    )
    inputs = Inputs(spark, data_dir)
    latest_snapshots = get_latest_snapshots(clean_market(inputs["market_history"]))
    index.rebuild(SourcingRun(inputs, Options(use_lookup=False)), latest_snapshots)
    index.add_lookup(inputs["lookup_listings"], "lookup")
    index.apply_market(inputs["market_listings"], "market")
    return index.read().select(*_OUTPUT_COLUMNS)


def _get_market_rows(indexed_rows: DataFrame) -> DataFrame:
    """Return each ASIN's market rows from its lowest barcode, since the index duplicates them per barcode."""
    priced_rows = materialize(
        indexed_rows.filter("bb IS NOT NULL").select(*_BARCODE_ASIN_KEY, *MARKET_VALUES)
    )
    min_barcodes = priced_rows.groupBy("asin").agg(F.min("barcode").alias("barcode"))
    return skew_join(priced_rows, min_barcodes, _BARCODE_ASIN_KEY, "left_semi").drop(
        "barcode"
    )
