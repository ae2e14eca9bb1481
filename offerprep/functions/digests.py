"""Content digests for comparing groups of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_digest(*columns: str) -> Column:
    """Return an order-independent aggregate hash of a group's rows, including duplicates.

    Sums three independent 60-bit hashes of each row, which allows partial aggregation before the
    shuffle and makes the collision probability negligible.
    """
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    values = [*columns, *map(F.isnull, columns)]
    hashes = [
        F.shiftright(F.xxhash64(F.lit(seed), *values), 4).cast("decimal(18,0)")
        for seed in range(3)
    ]
    return F.struct(*map(F.sum, hashes))
