"""Analyst-configurable thresholds and flags."""

from dataclasses import dataclass
from datetime import date

from offerprep.functions.brands import FIRST_TOKEN, HYPHEN

MIN_STOCK = 20
MAX_RANK = 250_000

# Default run date for jobs, fixed so that reruns are reproducible.
# The CLI passes the actual date.
RUN_DATE = date(2026, 7, 1)


@dataclass(frozen=True)
class Options:
    """Configuration for a sourcing run.

    min_stock: minimum stock (inclusive) required to keep a line whose stock is known.
    max_rank: exclusive upper bound for both sales ranks.
    use_lookup: whether to look up barcodes that are missing from the catalog.
    drop_restricted: whether to derive brands and drop lines with a restricted brand.
    brand_rule: how to extract the brand from a description, 'first_token' or 'hyphen'.
    allowed_brands: case-insensitive allowlist of restricted brands that may still be sold.
    """

    min_stock: int = MIN_STOCK
    max_rank: int = MAX_RANK
    use_lookup: bool = True
    drop_restricted: bool = False
    brand_rule: str = FIRST_TOKEN
    allowed_brands: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.brand_rule not in (FIRST_TOKEN, HYPHEN):
            raise ValueError(
                f"brand_rule must be {FIRST_TOKEN!r} or {HYPHEN!r}, not {self.brand_rule!r}"
            )


STANDARD = Options(drop_restricted=True)
CATALOG_ONLY = Options(use_lookup=False)
