"""Training, saving and loading MLlib models."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_TASKS = 8
_EXAMPLES_PER_TASK = 200_000


def feature_vector(*features: Column) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>"))


@contextmanager
def training_set(
    examples: DataFrame, key: list[str]
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the examples, cached with deterministic partitioning and ordering, and their row count.

    MLlib seeds its sampling per partition, so this is required for reproducible training.
    """
    count = examples.count()
    partitioned = examples.repartition(
        max(_MIN_TASKS, count // _EXAMPLES_PER_TASK), *key
    ).sortWithinPartitions(*key)
    try:
        yield partitioned.persist(), count
    finally:
        partitioned.unpersist()


def save_and_load(model: Model, path: str) -> Model:
    model.write().overwrite().save(path)
    return type(model).load(path)


def train(
    estimator: Estimator, examples: DataFrame, key: list[str], path: str
) -> Model | None:
    """Fit a model on ``features`` and ``label``, then save and reload it. Return None if there are no examples."""
    with training_set(examples.select(*key, "features", "label"), key) as (
        training_data,
        count,
    ):
        return save_and_load(estimator.fit(training_data), path) if count else None
