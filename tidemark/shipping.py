"""Serialize this package's code with a query, so executors do not need it installed."""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle

_pickle_lock = threading.Lock()


@contextmanager
def shipping_own_code() -> Iterator[None]:
    """Pickle this package's functions and classes by value when passed to Spark in this block."""
    package = sys.modules[__package__]
    with _pickle_lock:
        cloudpickle.register_pickle_by_value(package)
        try:
            yield
        finally:
            cloudpickle.unregister_pickle_by_value(package)
