"""Shipping the NumPy kernel to executors.

Functions that run in tasks reference the kernel module; registering it for pickling by
value sends its code with each task, so executors need only NumPy, not this package.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    if module.__name__ not in cloudpickle.cloudpickle._PICKLE_BY_VALUE_MODULES:
        cloudpickle.register_pickle_by_value(module)
