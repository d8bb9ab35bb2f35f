"""Broadcast a model or encoder of bounded size so that each Python worker receives it once."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even where this package isn't installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value along with its class definition. Workers cache both across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
