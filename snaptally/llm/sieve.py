"""A filter for keys of bounded size, tested before an exact join.

Every member passes and most other values don't, so a large table can drop
rows without a match before it is shuffled.  The filter has 8 to 16 bits for
each member, but at most 2**MOST_BITS; when it fills up more rows pass and the
join behind it does more of the work, with the same result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.llm.text_arrays import U64, mix

LEAST_BITS = 16
MOST_BITS = 29


def _place(values: np.ndarray, bits: int) -> np.ndarray:
    return mix(values.astype(np.int64).view(U64)) >> U64(64 - bits)


def build(members: DataFrame, column: str) -> Broadcast:
    """Broadcast the filter of a long column; at most 2**MOST_BITS / 8 bytes.

    ``members`` is read twice, so it should be a written table.  The members are
    placed in tasks; the driver gets one row for each 64-bit word that is in use.
    """
    size = min(max((8 * members.count()).bit_length(), LEAST_BITS), MOST_BITS)

    def place(parts):
        for part in parts:
            spot = _place(part["v"].to_numpy(), size)
            yield part.assign(word=(spot >> U64(6)).astype(np.int64),
                              bit=(U64(1) << (spot & U64(63))).view(np.int64))[["word", "bit"]]

    words = (members.select(F.col(column).cast("long").alias("v")).where("v is not null")
             .mapInPandas(place, "word long, bit long")
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << (size - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return members.sparkSession.sparkContext.broadcast(table)


def passes(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values may be members; all members are among them."""
    spot = _place(values, len(table).bit_length() + 5)
    bits = table.view(U64)[(spot >> U64(6)).astype(np.int64)]
    return (bits >> (spot & U64(63))) & U64(1) == 1
