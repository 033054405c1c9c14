"""Column expressions over vectors stored as arrays of doubles."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this dimension, expressions are unrolled per coordinate and stay in whole-stage codegen.
# Larger ones would exceed the JVM's compilation size limit, so they loop over the array instead.
UNROLL_LIMIT = 32


def is_finite(vector: str) -> Column:
    """Check that the vector is non-empty and contains no null, NaN or infinity. Never evaluates to null."""
    # NaN sorts above infinity, and `array_contains` returns null if there is no match and the array has a null.
    return F.expr(
        f"coalesce(array_max({vector}) < double('inf')"
        f" AND NOT array_contains({vector}, double('-inf')), false)"
    )


def is_valid(vector: str, dimension: int) -> Column:
    """Check that the vector consists of exactly `dimension` finite values. Never evaluates to null."""
    return F.expr(f"{vector} IS NOT NULL AND size({vector}) = {dimension}") & is_finite(
        vector
    )


def distance(
    left: str, right: str, dimension: int, variances: str | None = None
) -> Column:
    """Return the Euclidean distance, or the diagonal Mahalanobis distance if a `variances` column is given."""

    def build_term(axis: int | str) -> str:
        diff = f"({left}[{axis}] - {right}[{axis}])"
        return f"{diff} * {diff}" + (f" / {variances}[{axis}]" if variances else "")

    if dimension <= UNROLL_LIMIT:
        sum_expr = " + ".join(build_term(axis) for axis in range(dimension))
    else:
        sum_expr = f"aggregate(sequence(0, {dimension - 1}), 0D, (total, axis) -> total + {build_term('axis')})"
    return F.expr(f"sqrt({sum_expr})")


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
