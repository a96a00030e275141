"""Column expressions shared by the operators (all JVM-side built-ins)."""

from snaptally.functions.columns import (
    broadcast_if_small,
    contains_word,
    dedupe_requests,
    first_failing,
    leader,
    ntz,
    null_safe_join,
    outside_count,
    winning_pct,
)
from snaptally.functions.ordering import ordered_position, rank_desc, sorted_position
from snaptally.functions.repeats import (counted_rows, distinct_rows, rows_not_in,
                                         rows_with_keys, split_repeats)

__all__ = [
    "broadcast_if_small",
    "contains_word", "counted_rows", "dedupe_requests", "distinct_rows", "first_failing", "leader",
    "ntz", "null_safe_join", "outside_count", "ordered_position", "rank_desc", "rows_not_in",
    "rows_with_keys", "sorted_position", "split_repeats", "winning_pct",
]
