"""Fixtures for the training-data operators."""

from collections.abc import Iterator

import pytest

from tallymill.settings import configured
from tests.llm.support import FORCE_SHARDING_CONF


@pytest.fixture(params=["small", "crowded"])
def crowded_or_not(request, spark) -> Iterator[None]:
    """Run the test twice: with the default limits and with sharding forced for every group."""
    with configured(spark, FORCE_SHARDING_CONF if request.param == "crowded" else {}):
        yield
