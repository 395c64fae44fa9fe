"""Helpers for broadcasting this package's objects to executors that do not have it installed."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` along with its class definitions. The value must be of bounded size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


@contextmanager
def broadcasting(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast `value` and destroy it on exit. Materialize dependent results inside the block."""
    value_bc = broadcast(spark, value)
    try:
        yield value_bc
    finally:
        value_bc.destroy()


class _PickleByValue:
    """Serializes with cloudpickle, as Spark's plain pickling of broadcasts stores classes by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple[Callable, tuple[bytes]]:
        return pickle.loads, (cloudpickle.dumps(self._value),)
