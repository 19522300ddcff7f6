"""Autouse checks for all corpus tests."""

from types import FunctionType

import pytest
from pyspark import cloudpickle


@pytest.fixture(autouse=True)
def task_code_needs_no_installed_library(monkeypatch):
    """Fail if a rostersift class or function is pickled by reference.

    Local workers can import the library, but cluster workers cannot.
    """
    original_reducer = cloudpickle.CloudPickler.reducer_override

    def reduce_and_check(pickler, obj):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and isinstance(obj, (type, FunctionType)):
            assert not obj.__module__.startswith("rostersift"), obj
        return reduced

    monkeypatch.setattr(cloudpickle.CloudPickler, "reducer_override", reduce_and_check)
