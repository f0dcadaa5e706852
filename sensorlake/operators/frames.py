"""Generic table steps used by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where none of ``cols`` is null."""
    return df.dropna(how="any", subset=list(cols))


def mask_not_below(df: DataFrame, cols: Sequence[str], limit: float) -> DataFrame:
    """Each cell of ``cols`` kept when below ``limit``, else null; every row kept."""
    return df.withColumns({c: F.when(F.col(c) < limit, F.col(c)) for c in cols})


def packed_order(major: Column, minor: Column) -> Column:
    """Two whole numbers as one that sorts like the pair.

    As a fixed-width value it keeps "first row" aggregates in hash tables; a struct of the
    two would have every input row sorted.  ``major`` must lie within 18 digits.
    """
    return (major.cast("decimal(18,0)") * F.lit(str(2 ** 64)).cast("decimal(20,0)")
            + (minor.cast("decimal(19,0)") + F.lit(str(2 ** 63)).cast("decimal(19,0)"))).cast("decimal(38,0)")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` values in each group of ``keys``.

    ``min`` over a struct led by the order columns is a partial aggregate: each
    task reduces its rows to one per group before the shuffle, so a hot group
    never lands whole on one task.  Ties on ``order`` pick the smallest row.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_first")
    return (df.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest]))


def first_by_place(df: DataFrame, keys: Sequence[str], place: Column) -> DataFrame:
    """The row with the smallest ``place``, a number, in each group of ``keys``.

    Like ``first_per_group`` but without sorting, for rows whose places are unique or
    whose rows at the same place are copies of each other.
    """
    return df.groupBy(*keys).agg(*[F.min_by(c, place).alias(c) for c in df.columns if c not in keys])


def order_by_time(df: DataFrame, col: str, ascending: bool = True, within: Sequence[str] = ()) -> DataFrame:
    """Final output order by a time column, ``within`` other ones (sort only results, never inputs)."""
    c = F.col(col)
    return df.orderBy(*within, c.asc_nulls_last() if ascending else c.desc_nulls_last())


def with_columns_once(df: DataFrame, exprs: dict) -> DataFrame:
    """Add columns whose expressions must be evaluated exactly once per row.

    A later filter on a plain projected column is pushed below the projection
    with the column's expression substituted into it, once per reference; for
    a JSON parse that multiplies the most expensive step of the job.  Producing
    the columns from a one-row generator keeps them opaque to that rewrite.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
