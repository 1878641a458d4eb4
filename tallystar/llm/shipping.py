"""Broadcast variables for instances of this package's classes."""

from __future__ import annotations

import pickle
from dataclasses import dataclass
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: Any

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value with its class definition, cloudpickled like a task function.

    Each Python worker reuses its copy across tasks, including anything the value has cached.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
