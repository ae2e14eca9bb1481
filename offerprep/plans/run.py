"""Pipeline definition for a sourcing run."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerprep.operators.brands import (
    derive_brands,
    effective_restrictions,
    exclude_restricted_brands,
    flag_restricted,
)
from offerprep.operators.catalog import clean_catalog
from offerprep.operators.columns import (
    get_column_headers,
    rename_without_collisions,
    restore_headers,
)
from offerprep.operators.joins import (
    drop_overlapping_columns,
    filter_by_keys,
    skew_join,
)
from offerprep.operators.listings import find_missing_barcodes, listing_index
from offerprep.operators.lookup import explode_barcodes, lookup_pairs
from offerprep.operators.market import (
    MARKET_VALUES,
    attach_market,
    clean_market,
    filter_sales_rank,
    filter_sellable,
)
from offerprep.operators.offers import (
    OFFER_BARCODE,
    consolidate_offers,
    filter_min_stock,
    filter_valid_barcodes,
    parse_lines,
)
from offerprep.operators.report import (
    attach_offer,
    backfill_description,
    layout_report,
    propagate_first_description,
)
from offerprep.operators.tuning import estimate_size_bytes, repartition_small_scan
from offerprep.options import STANDARD, Options
from offerprep.sources.inputs import REQUIRED_COLUMNS, Inputs
from offerprep.storage.folders import materialize

# Options that an offer can override when the run enables own_options.
PER_OFFER_OPTIONS = ("min_stock", "max_rank", "use_lookup", "drop_restricted")

# Pre-filter threshold: at this many catalog file bytes per offer row, most of the catalog matches no offer.
NARROW_OFFER_BYTES = 100

# Column names reserved by the pipeline. A conflicting input column is prefixed but keeps its original header.
_RESERVED_COLUMNS = frozenset(
    [
        *REQUIRED_COLUMNS["offer_files"],
        *REQUIRED_COLUMNS["offer_lines"],
        *REQUIRED_COLUMNS["catalog_listings"],
        *PER_OFFER_OPTIONS,
        *MARKET_VALUES,
        "brand_rule",
        "allowed_brands",
        "brand_key",
        "restricted",
        "qty",
        "qty_open",
        "line_count",
        "origin",
        "target",
        "cost",
    ]
)


class SourcingRun:
    """Pipeline that builds a report from a batch of offers, exposing each step's result as a property.

    Offers are processed independently, and inputs are loaded lazily. An offer's brand_rule and
    allowed_brands always apply. Its threshold and flag overrides apply only with ``own_options``,
    in which case ``options`` supplies the defaults for unset values.
    """

    def __init__(
        self, inputs: Inputs, options: Options = Options(), own_options: bool = False
    ) -> None:
        self.inputs = inputs
        self.options = options
        self.own_options = own_options
        self._own = [
            name
            for name in PER_OFFER_OPTIONS
            if own_options and name in inputs["offer_files"].columns
        ]

    @classmethod
    def standard(cls, spark: SparkSession, data_dir: str) -> "SourcingRun":
        """Create a run over ``data_dir`` with default thresholds and with brand restrictions and lookup enabled."""
        return cls(Inputs(spark, data_dir), STANDARD)

    def check_inputs(self) -> None:
        """Validate the report's inputs and fail fast, listing everything that is missing."""
        restriction_inputs = ["restricted_brands"] if self._drops_brands else []
        self.inputs.check(
            ["offer_files", "offer_lines", *restriction_inputs, *self.product_inputs]
        )

    @property
    def product_inputs(self) -> list[str]:
        """Names of the inputs that provide barcode-to-listing mappings and market data."""
        return [
            "catalog_listings",
            "market_listings",
            *(["lookup_listings"] if self.uses_lookup else []),
        ]

    def option(self, name: str) -> Column:
        """Return an option as a column for lines and prepared rows: the per-offer override or the run default."""
        return F.col(name) if name in self._own else F.lit(getattr(self.options, name))

    @property
    def uses_lookup(self) -> bool:
        """Whether any offer may use the barcode lookup. A missing lookup input is treated as empty."""
        return (
            self.options.use_lookup or "use_lookup" in self._own
        ) and "lookup_listings" in self.inputs

    @cached_property
    def loosest_rank(self) -> int:
        """The maximum sales rank threshold across all offers."""
        if "max_rank" in self._own:
            return self.offer_settings.agg(F.max("max_rank")).first()[0] or 0
        return self.options.max_rank

    @cached_property
    def offer_settings(self) -> DataFrame:
        """Per-offer settings to join to the lines, with defaults applied and allowed brands lowercased."""
        offers = self.inputs["offer_files"]

        def column_or_default(name: str) -> Column:
            default = F.lit(getattr(self.options, name))
            return (
                F.coalesce(name, default) if name in offers.columns else default
            ).alias(name)

        allowed_brands_sql = (
            "allowed_brands"
            if "allowed_brands" in offers.columns
            else "CAST(NULL AS ARRAY<STRING>)"
        )
        return offers.select(
            *REQUIRED_COLUMNS["offer_files"],
            F.expr(
                f"transform({allowed_brands_sql}, brand -> lower(brand)) AS allowed_brands"
            ),
            *[column_or_default(name) for name in ("brand_rule", *self._own)],
        )

    @cached_property
    def parsed_lines(self) -> DataFrame:
        """All lines with typed barcode, price and stock, including lines with no matching offer."""
        return parse_lines(
            repartition_small_scan(self._raw_lines, "offer_id", "row_pos")
        )

    @cached_property
    def lines(self) -> DataFrame:
        """Parsed lines inner-joined to their offer's settings."""
        return skew_join(self.parsed_lines, self.offer_settings, "offer_id")

    @cached_property
    def restrictions(self) -> DataFrame:
        return effective_restrictions(
            self.inputs["restricted_brands"], self.options.allowed_brands
        )

    @cached_property
    def flagged_lines(self) -> DataFrame:
        """Lines with the derived ``brand``, ``brand_key`` and ``restricted`` columns."""
        return flag_restricted(derive_brands(self.lines), self.restrictions)

    @cached_property
    def permitted_lines(self) -> DataFrame:
        """Lines with a valid barcode, excluding restricted brands where restrictions apply."""
        lines = filter_valid_barcodes(self.lines)
        if not self._drops_brands:
            return lines
        drop_restricted = self.option("drop_restricted")
        permitted = exclude_restricted_brands(lines, self.restrictions, drop_restricted)
        # Downstream steps treat a brand derived for the restriction check as supplied by the offer.
        return permitted.withColumn("has_brand", F.col("has_brand") | drop_restricted)

    @cached_property
    def kept_lines(self) -> DataFrame:
        """Permitted lines that pass the minimum stock filter."""
        return filter_min_stock(self.permitted_lines, self.option("min_stock"))

    @cached_property
    def prepared(self) -> DataFrame:
        """Filtered lines with duplicate barcodes merged."""
        return self.merge_lines(self.kept_lines)

    @cached_property
    def offered_barcodes(self) -> DataFrame:
        """Distinct (offer, barcode) pairs in the prepared rows."""
        return self.kept_lines.select(*OFFER_BARCODE, *self._own).distinct()

    @cached_property
    def missing_barcodes(self) -> DataFrame:
        """Offered barcodes missing from the catalog, each with its ``offer_count``."""
        return self.not_in_catalog(
            self.offered_barcodes.groupBy("barcode").agg(
                F.expr("count(*) AS offer_count")
            )
        )

    @cached_property
    def catalog(self) -> DataFrame:
        schema_columns = (*REQUIRED_COLUMNS["catalog_listings"], "brand")
        return _prefix_conflicting_columns(
            clean_catalog(self.inputs["catalog_listings"]),
            schema_columns,
            "catalog",
            "extras",
            "extra_cells",
        )

    @cached_property
    def lookup_pairs(self) -> DataFrame:
        return lookup_pairs(self.inputs["lookup_listings"])

    @cached_property
    def listing_index(self) -> DataFrame:
        """Permitted listings for all barcodes, including those not in any offer."""
        return listing_index(
            self.catalog, self.lookup_pairs if self.uses_lookup else None
        )

    @cached_property
    def listings(self) -> DataFrame:
        """Permitted listings for each offer's barcodes."""
        listing_columns = ["asin", "origin", "catalog_row", "sku"]
        matched = skew_join(
            self.offered_barcodes,
            self.listing_index.select("barcode", *listing_columns),
            "barcode",
        )
        return matched.filter(self._origin_is_wanted()).select(
            *OFFER_BARCODE, *listing_columns
        )

    @cached_property
    def market(self) -> DataFrame:
        return clean_market(self.inputs["market_listings"])

    @cached_property
    def sellable_market(self) -> DataFrame:
        """Market rows that meet the run's sales rank threshold and have a price and a fee."""
        return filter_sellable(self.market, self.options.max_rank)

    @cached_property
    def sellable_listings(self) -> DataFrame:
        """The listing index joined to every market row that is sellable under the maximum rank threshold."""
        return attach_market(
            self.listing_index, filter_sellable(self.market, self.loosest_rank)
        )

    @cached_property
    def report(self) -> DataFrame:
        """The sourcing report. Prepared offers are materialized so the lines are scanned only once."""
        self.check_inputs()
        prepared = materialize(self.prepared)
        return self.report_of(prepared, self.sellable_listings_of(prepared))

    @cached_property
    def offer_columns(self) -> list[str]:
        """Supplier columns that pass through to the report."""
        known_columns = (*REQUIRED_COLUMNS["offer_lines"], "loaded_at")
        return [
            "brand",
            *[name for name in self._raw_lines.columns if name not in known_columns],
        ]

    def merge_lines(self, filtered_lines: DataFrame) -> DataFrame:
        """Merge duplicate barcodes in the filtered lines into prepared rows, preserving column headers."""
        merged = consolidate_offers(
            filtered_lines, ["has_brand", *self.offer_columns, *self._own]
        )
        return restore_headers(filtered_lines, merged)

    def not_in_catalog(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose barcode has no match in the catalog."""
        return find_missing_barcodes(rows, self.catalog)

    def listings_of(self, offer_rows: DataFrame) -> DataFrame:
        """Return the permitted listings for the materialized offer rows' barcodes, or a superset of them.

        The catalog and lookup are filtered at scan time, so only rows for those barcodes are shuffled.
        """
        pairs = None
        if self.uses_lookup:
            codes = filter_by_keys(
                explode_barcodes(self.inputs["lookup_listings"]), offer_rows, "barcode"
            )
            pairs = codes.select("barcode", "asin").distinct()
        return listing_index(filter_by_keys(self.catalog, offer_rows, "barcode"), pairs)

    def with_market(self, listings: DataFrame) -> DataFrame:
        """Join materialized listings to every market row that is sellable under the maximum rank threshold.

        Market data is pre-filtered by ASIN to avoid shuffling unmatched rows.
        """
        return attach_market(
            listings,
            filter_by_keys(
                filter_sellable(self.market, self.loosest_rank), listings, "asin"
            ),
        )

    def sellable_listings_of(self, offer_rows: DataFrame) -> DataFrame:
        """Return the sellable listings for the materialized offer rows' barcodes.

        Falls back to all sellable listings when pre-filtering would not be worth the cost.
        """
        if offer_rows.count() * NARROW_OFFER_BYTES > estimate_size_bytes(
            self.inputs["catalog_listings"]
        ):
            return self.sellable_listings
        return self.with_market(materialize(self.listings_of(offer_rows)))

    def shortlist(self, prepared: DataFrame, listings: DataFrame) -> DataFrame:
        """Join prepared rows to their sellable listings on barcode, without applying the report layout."""
        rows = attach_offer(listings, prepared)
        if "max_rank" in self._own:
            rows = filter_sales_rank(rows, self.option("max_rank"))
        return rows.filter(self._origin_is_wanted())

    def report_of(self, prepared: DataFrame, listings: DataFrame) -> DataFrame:
        """Build the report from materialized prepared rows and the sellable listings for their barcodes.

        A supplier column overrides a catalog column only if their headers match exactly.
        """
        offer_headers = _get_passthrough_headers(prepared)
        overridden = [
            name
            for name, header in _get_passthrough_headers(listings).items()
            if header in offer_headers.values()
        ]
        listings = drop_overlapping_columns(
            listings.drop(*overridden), prepared, ["barcode", "brand"]
        )
        rows = self.shortlist(propagate_first_description(prepared), listings)
        return layout_report(
            backfill_description(rows),
            [*_get_passthrough_headers(listings), "brand", *offer_headers],
        )

    @property
    def _drops_brands(self) -> bool:
        return self.options.drop_restricted or "drop_restricted" in self._own

    @cached_property
    def _raw_lines(self) -> DataFrame:
        return _prefix_conflicting_columns(
            self.inputs["offer_lines"], REQUIRED_COLUMNS["offer_lines"], "supplier"
        )

    def _origin_is_wanted(self) -> Column:
        return self.option("use_lookup") | F.expr("origin = 'catalog'")


def _get_passthrough_headers(rows: DataFrame) -> dict[str, str]:
    return {
        name: header
        for name, header in get_column_headers(rows).items()
        if name not in _RESERVED_COLUMNS
    }


def _prefix_conflicting_columns(
    df: DataFrame, schema_columns: tuple[str, ...], prefix: str, *extra_reserved: str
) -> DataFrame:
    conflicts = [
        name
        for name in df.columns
        if name.lower() in (*_RESERVED_COLUMNS, *extra_reserved) or name.startswith("_")
    ]
    return rename_without_collisions(
        df,
        {name: f"{prefix} {name}" for name in conflicts if name not in schema_columns},
    )
