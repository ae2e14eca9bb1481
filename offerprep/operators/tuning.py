"""Performance tuning helpers that change a query plan's cost but never its result."""

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_MAX_BROADCAST_FILE_BYTES = 2 << 20
# Spark's minimum file split size under the default configuration.
_SPLIT_BYTES = 4 << 20
_RANGE_BUCKETS = 4_096
_MAX_RANGES = 64
# By default, Spark pushes individual IN values down to Parquet only for lists up to this length.
_MAX_IN_LIST_SIZE = 10
_MAX_IN_LISTS = 25


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table that is expected to be small, if its file size confirms that.

    This avoids shuffling the other side of the join, even when automatic broadcasts are disabled.
    A table over the size limit is returned without a hint.
    """
    return (
        F.broadcast(df) if estimate_size_bytes(df) <= _MAX_BROADCAST_FILE_BYTES else df
    )


def build_range_filter(
    df: DataFrame, key: str, reach: int = 0, bounds: tuple[int, int] | None = None
) -> Column:
    """Build a predicate that matches every integer key within ``reach`` of a key in ``df``.

    The predicate is a few ranges that exclude the widest gaps between keys, enabling data skipping
    on sorted files. False positives are possible. ``df`` is read twice, or only once if the key's
    minimum and maximum are passed as ``bounds``.
    """
    low, high = bounds or df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(False)
    buckets = df.dropna(subset=key).groupBy(
        F.expr(f"{key} DIV {(high - low) // _RANGE_BUCKETS + 1}")
    )
    _, starts, ends = zip(*sorted(buckets.agg(F.min(key), F.max(key)).collect()))
    gaps = [
        (end + reach, start - reach)
        for end, start in zip(ends, starts[1:])
        if start - end > 2 * reach + 1
    ]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    edges = [low - reach, *[edge for gap in widest_gaps for edge in gap], high + reach]
    return F.expr(
        " OR ".join(
            f"{key} >= {start} AND {key} <= {end}"
            for start, end in zip(edges[::2], edges[1::2])
        )
    )


def build_in_filter(key: str, values: list[int]) -> Column:
    """Build a predicate that matches rows whose integer key is in ``values``.

    A long IN list is pushed down to Parquet as a min/max range, which is ineffective for scattered values.
    Moderately long lists are therefore repeated as short IN lists, so only the matching pages are read.
    """

    def build_in_clause(batch: tuple[int, ...]) -> str:
        return f"{key} IN ({', '.join(map(str, batch)) or 'NULL'})"

    predicate = F.expr(build_in_clause(tuple(values)))
    clauses = list(map(build_in_clause, batched(sorted(values), _MAX_IN_LIST_SIZE)))
    return (
        predicate & F.expr(" OR ".join(clauses))
        if 1 < len(clauses) <= _MAX_IN_LISTS
        else predicate
    )


def hot_values(df: DataFrame, key: str) -> list:
    """Return the non-null key values whose row count exceeds half that of an average shuffle partition.

    There are at most two per partition, regardless of data size. Only the key column is read, once.
    """
    max_hot_keys = 2 * get_shuffle_partition_count(df.sparkSession)
    # The first row is the rollup's grand total.
    top_counts = (
        df.dropna(subset=key)
        .rollup(key)
        .count()
        .orderBy(F.desc("count"), key)
        .take(max_hot_keys + 1)
    )
    return [
        value
        for value, count in top_counts[1:]
        if count * max_hot_keys > top_counts[0]["count"]
    ]


def pushdown_barrier(col: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and joins do not re-evaluate it.

    Catalyst inlines a projected expression into every predicate it pushes down, but does not
    inline a generator's output.
    """
    return F.explode(F.array(col))


def get_shuffle_partition_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with too few partitions to use the available cores. Large scans are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() >= num_cores:
        return df
    return df.repartition(num_cores, *keys)


def spread_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan smaller than one split per core, for rows that cost far more to process than to shuffle.

    Unlike ``repartition_small_scan``, this checks file size: a small Parquet file may have several
    splits, but its only row group falls in just one of them. Larger scans are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _SPLIT_BYTES
        else df
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
