"""Lets Python workers run this package's task code without having the package installed."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, rather than by import path."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
