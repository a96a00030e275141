"""Repeated rows and keys, found without shuffling whole rows.

A feed repeats few of its rows.  A first pass shuffles only a hash of each
row and keeps those that occur more than once; rows with other hashes have no
equal and stay where they are.  Only the rest is compared in full, so equal
hashes of different rows do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.plans.output import new_version_path, write_table

# Hashes that every task gets at most; a table with more repeats is compared in full.
MAX_HASHES = 5_000_000


def split_repeats(df: DataFrame, columns: list[str] | None = None,
                  max_hashes: int = MAX_HASHES) -> tuple[DataFrame | None, DataFrame]:
    """(rows that no other row equals in ``columns``, all others); NULL equals NULL.

    The others may include rows without an equal.  With more than
    ``max_hashes`` repeated hashes they are the whole table and the first part is None.
    """
    of_row = F.xxhash64(*(columns or df.columns))
    hashes = write_table(
        df.select(of_row.alias("__hash")).groupBy("__hash").agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("__hash"), new_version_path(df.sparkSession, "repeated_hashes"))
    if hashes.count() > max_hashes:
        return None, df
    hashed, known = df.withColumn("__hash", of_row), F.broadcast(hashes)
    return (hashed.join(known, "__hash", "left_anti").select(*df.columns),
            hashed.join(known, "__hash", "left_semi").select(*df.columns))


def distinct_rows(df: DataFrame, max_hashes: int = MAX_HASHES) -> DataFrame:
    """``df.distinct()`` for tables with few repeated rows."""
    alone, others = split_repeats(df, max_hashes=max_hashes)
    return others.distinct() if alone is None else alone.unionByName(others.distinct())


def counted_rows(df: DataFrame, name: str, max_hashes: int = MAX_HASHES) -> DataFrame:
    """The distinct rows with the number of their copies as ``name``."""
    alone, others = split_repeats(df, max_hashes=max_hashes)
    groups = others.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
    return groups if alone is None else \
        alone.withColumn(name, F.lit(1).cast("bigint")).unionByName(groups)


def rows_not_in(df: DataFrame, table: DataFrame, max_hashes: int = MAX_HASHES) -> DataFrame:
    """The distinct rows of ``df`` that ``table`` does not hold, for a ``df`` without repeats.

    NULL equals NULL.  Only rows whose hash occurs in both are compared in full.
    """
    spark, hashes = df.sparkSession, F.xxhash64(*df.columns).alias("__hash")
    own = write_table(df.select(hashes), new_version_path(spark, "row_hashes"))
    known = F.broadcast(own) if own.count() <= max_hashes else own
    shared = write_table(table.select(hashes).join(known, "__hash", "left_semi").distinct(),
                         new_version_path(spark, "shared_hashes"))
    if shared.count() > max_hashes:
        return df.subtract(table)

    def having(rows: DataFrame, how: str) -> DataFrame:
        return rows.withColumn("__hash", hashes).join(F.broadcast(shared), "__hash", how) \
            .select(*df.columns)

    return having(df, "left_anti").unionByName(having(df, "left_semi").subtract(having(table, "left_semi")))


def rows_with_keys(df: DataFrame, keys: DataFrame, max_hashes: int = MAX_HASHES) -> DataFrame:
    """Rows of ``df`` whose columns named as those of ``keys`` equal one of its rows.

    NULL matches nothing.  Rows are first sorted out by a hash of the key, so
    only those that match are shuffled.
    """
    of_key = F.xxhash64(*keys.columns)
    keys = write_table(keys.withColumn("__hash", of_key),
                       new_version_path(df.sparkSession, "row_keys"))
    exact = keys.drop("__hash")
    if keys.count() <= max_hashes:
        df = df.withColumn("__hash", of_key) \
            .join(F.broadcast(keys.select("__hash")), "__hash", "left_semi").select(*df.columns)
    return df.join(exact, exact.columns, "left_semi").select(*df.columns)
