"""Expressions for handling null, NaN and infinite measurements so that they don't distort computed metrics."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    expr,
    inline,
    lit,
    nanvl,
    sqrt,
    stddev_pop,
    when,
)

DIGEST_COLUMNS = ("digest_high", "digest_low")


def not_null(*col_names: str) -> Column:
    """Check that all given columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names) or "true")


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def round_for_comparison(value: Column | str) -> Column:
    """Round to 6 decimal places so that floating-point summation order can't affect a rank or threshold check."""
    return F.round(value, 6)


def population_std(value: Column | str) -> Column:
    """Aggregate function: return the population standard deviation, which is exactly 0 if all values are equal.

    Returns infinity if the squares overflow. Spark would return NaN, which compares greater than any threshold.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(
        nanvl(stddev_pop(value), lit(math.inf))
    )


def root_mean_square(error: Column | str) -> Column:
    """Aggregate function: return the RMSE of the given forecast errors."""
    return sqrt(avg(F.pow(error, 2)))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of `columns` as the two `DIGEST_COLUMNS`. Nulls hash equally, as do NaNs.

    Grouping by the digest shuffles 16 bytes per row instead of every column. xxhash64 skips nulls, so each
    value is paired with a null indicator to distinguish (1, null) from (null, 1).
    """
    hash_inputs = ", ".join(f"isnull({name}), {name}" for name in columns)
    hash_exprs = ", ".join(
        f"xxhash64({seed}, {hash_inputs}) AS {name}"
        for seed, name in enumerate(DIGEST_COLUMNS)
    )
    return inline(expr(f"array(struct({hash_exprs}))"))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that downstream filters don't each re-evaluate it."""
    return explode(array(expression))
