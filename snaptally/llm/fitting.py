"""Fit a model on a bounded sample of rows, away from Spark's driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Model = TypeVar("Model")
#: Texts whose features are made at once.
TOGETHER = 64


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], Model]) -> Model:
    """What ``fit`` makes of all rows of ``sample``, of which there must be some.

    One task gets the rows, in any order, and the driver only the model, so
    neither the sample nor what the fit needs takes the driver's memory.  The
    caller bounds the sample.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.dumps(fit(pa.Table.from_batches(batches)))
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    return pickle.loads(sample.repartition(1).mapInArrow(run, "model binary").collect()[0]["model"])


def parts(texts: list[bytes]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Some texts after the other: which ones, their bytes, and their offsets."""
    for begin in range(0, len(texts), TOGETHER):
        some = slice(begin, begin + TOGETHER)
        at = np.concatenate(([0], np.cumsum([len(t) for t in texts[some]], dtype=np.int64)))
        yield some, np.frombuffer(b"".join(texts[some]), np.uint8), at
