"""What the Python workers of a Spark job need from the driver."""

from __future__ import annotations

import os
from pathlib import Path
from typing import TypeVar

from pyspark import Broadcast
from pyspark.sql import DataFrame

import memberlens

T = TypeVar("T")


def share(frame: DataFrame, value: T) -> Broadcast[T]:
    """Broadcast ``value`` for functions that will run over ``frame``.

    The workers import this package, so its folder joins their search path; that
    serves a source checkout, and does no harm where the package is installed.
    """
    context = frame.sparkSession.sparkContext
    root = str(Path(memberlens.__file__).parent.parent)
    path = [p for p in context.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in path:
        context.environment["PYTHONPATH"] = os.pathsep.join([*path, root])
    return context.broadcast(value)
