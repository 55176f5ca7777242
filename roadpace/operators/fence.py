"""Prevent predicate pushdown from recomputing expensive columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, blocking predicate pushdown on `columns` so that later filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expressions once per
    reference, which would parse a message or a number repeatedly. It does not push down filters on
    a generator's output, so the columns are passed through a single-row generator. Filters on
    other columns still reach the scan, but `columns` are computed even if they are never read.
    """
    passthrough_cols = [f"`{name}`" for name in df.columns if name not in columns]
    barrier_cols_sql = ", ".join(f"`{name}`" for name in columns)
    barrier_df = df.selectExpr(
        *passthrough_cols, f"inline(array(struct({barrier_cols_sql})))"
    )
    return barrier_df.selectExpr(*[f"`{name}`" for name in df.columns])
