"""Ranks and positions without a single-partition window.

A global ``rank()`` or ``row_number()`` runs in one task.  Here the ordering
value is first counted per distinct value (a hash aggregate with map-side
combine), the running count over those distinct values gives each value's
offset, and only rows that share a value are numbered by a window, so no
task ever holds more than one value's rows.

Keys that may be NULL are carried as two non-NULL columns (a NULL flag and
the value with NULL replaced), so the numbering window, the histogram and
the join back all hash the same plain columns and the big side is shuffled
once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptally.functions.columns import broadcast_if_small
from snaptally.plans.output import new_version_path, write_table

_FILL = {
    T.StringType: "",
    T.TimestampNTZType: "1970-01-01 00:00:00",
    T.TimestampType: _dt.datetime(1970, 1, 1),
    T.DateType: _dt.date(1970, 1, 1),
    T.BooleanType: False,
}


def _fill_for(dtype: T.DataType):
    for cls, v in _FILL.items():
        if isinstance(dtype, cls):
            return v
    return 0


def _encode(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Key columns for ``cols``: the column itself when it cannot be NULL
    (by schema), else a (NULL flag, filled value) pair.  Returns the key column names."""
    names = []
    for c in cols:
        if not df.schema[c].nullable:
            names.append(c)
            continue
        n, v = f"__n_{c}", f"__k_{c}"
        df = df.withColumn(n, F.col(c).isNull()).withColumn(
            v, F.coalesce(F.col(c), F.lit(_fill_for(df.schema[c].dataType))
                          .cast(df.schema[c].dataType)))
        names += [n, v]
    return df, names


def _order(df: DataFrame, value: str, desc: bool, nulls_first: bool) -> list[Column]:
    if not df.schema[value].nullable:
        v = F.col(value)
        return [v.desc() if desc else v.asc()]
    n, v = F.col(f"__n_{value}"), F.col(f"__k_{value}")
    return [n.desc() if nulls_first else n.asc(), v.desc() if desc else v.asc()]


def _positions(df: DataFrame, parts: list[str], value: str, desc: bool, nulls_first: bool,
               tiebreak: list[Column] | None, name: str,
               rank_only: bool) -> DataFrame:
    enc, part_keys = _encode(df, parts)
    enc, value_keys = _encode(enc, [value])
    keys = part_keys + value_keys
    hist = enc.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    w = (Window.partitionBy(*part_keys) if part_keys else Window.partitionBy()) \
        .orderBy(*_order(df, value, desc, nulls_first)) \
        .rowsBetween(Window.unboundedPreceding, -1)
    off = hist.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    if rank_only:
        out = enc.join(off, keys).withColumn(name, (F.col("__before") + 1).cast("int"))
    else:
        within = Window.partitionBy(*keys).orderBy(*(tiebreak or [F.lit(1)]))
        numbered = enc.withColumn("__k", F.row_number().over(within))
        out = numbered.join(off, keys).withColumn(
            name, (F.col("__before") + F.col("__k")).cast("int")).drop("__k")
    return out.drop("__before", *[k for k in keys if k.startswith("__")])


def rank_desc(df: DataFrame, value: str, partition_by: list[str] | None = None,
              name: str = "ranking") -> DataFrame:
    """``rank()`` by ``value`` descending, NULLs last, within ``partition_by``.

    rank = 1 + rows of the partition with a strictly greater value; NULL
    values share the rank after all others.  Ties share a rank and leave gaps.
    """
    return _positions(df, list(partition_by or []), value, True, False, None, name, True)


def ordered_position(df: DataFrame, partition_by: list[str], value: str,
                     tiebreak: list[Column], desc: bool = False,
                     nulls_first: bool = True, name: str = "position"
                     ) -> DataFrame:
    """Number rows from 1 within ``partition_by`` by ``value`` then ``tiebreak``.

    Rows equal in value and tiebreak get consecutive numbers in any order.
    """
    return _positions(df, list(partition_by), value, desc, nulls_first, tiebreak, name, False)


def sorted_position(df: DataFrame, partition_by: list[str], order: list[str],
                    name: str = "position", kind: str = "int") -> DataFrame:
    """Number rows from 1 within ``partition_by`` by ``order``, NULLs first.

    The rows are range-partitioned over all keys, so neither a large group nor
    many equal values end up in one task; each task's rows get their place in
    it, and the rows of earlier tasks are added from counts per task and group.
    The sorted rows are written once, so all steps see the same order.  Rows
    equal in all keys get consecutive numbers in any order.  Columns of
    ``partition_by`` must not hold NULLs.  ``kind`` is the position's type, for
    groups of more rows than an int can number.
    """
    keys = [*partition_by, *order]
    rows = write_table(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("__at", F.monotonically_increasing_id()),
        new_version_path(df.sparkSession, "sorted_rows"), compression="zstd")
    # the upper bits of __at are the task's number
    rows = rows.withColumn("__task", F.shiftright("__at", 33))
    earlier = Window.partitionBy(*partition_by).orderBy("__task") \
        .rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*partition_by, "__task")
              .agg(F.min("__at").alias("__first"), F.count(F.lit(1)).alias("__n"))
              .withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))))
    # one row per task and group: written, so that its size is known before the join is planned
    starts = broadcast_if_small(write_table(starts, new_version_path(df.sparkSession, "task_starts")))
    place = F.col("__at") - F.col("__first") + F.col("__before") + 1
    return (rows.join(starts, [*partition_by, "__task"])
            .select(*df.columns, place.cast(kind).alias(name)))
