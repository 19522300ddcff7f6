"""Helpers for broadcasting models to executors."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Pickle a value together with its class definitions, which a plain broadcast would only reference by name."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
