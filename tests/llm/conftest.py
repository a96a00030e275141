"""The shared Spark session, with this package on its Python workers."""

import os

import pytest

from snaptally.session import ship_package


@pytest.fixture(autouse=True)
def _shipped(spark):
    ship_package(spark)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")
