"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest


@pytest.fixture
def small_batches(spark) -> Iterator[None]:
    """Reduce the Arrow batch size so each task processes many batches, as with large inputs."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, "2000")
    yield
    spark.conf.unset(conf_key)
