"""Fixtures for the training-data operator tests."""

import pytest

from ordermill.llm.windows import TaskSizes
from tests.support import sample_dir


@pytest.fixture(scope="session")
def corpus():
    return sample_dir("sf0.001")


@pytest.fixture(
    params=[
        pytest.param(TaskSizes(), id="whole buckets"),
        pytest.param(
            TaskSizes(30_000, largest_bucket=700, fan_out=3), id="split buckets, hops"
        ),
        pytest.param(TaskSizes(largest_load=20_000), id="overflowing shards"),
    ]
)
def sizes(request):
    return request.param
