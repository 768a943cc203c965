"""Tests that the suite's workers cannot import the package, since executors must not depend on it."""

from importlib.util import find_spec
from pathlib import Path

import pytest


def test_package_is_not_in_worker_working_directory(spark):
    def probe_worker(_):
        return Path("tickerloom").exists(), bool(find_spec("tickerloom"))

    is_in_working_dir, is_importable = (
        spark.sparkContext.parallelize([0], 1).map(probe_worker).first()
    )
    assert not is_in_working_dir
    if is_importable:
        pytest.skip("the package is installed")
