"""Statistical expressions with well-defined results for edge cases."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The last digits of a floating-point sum depend on summation order, so rankings round them off.
RANKING_DECIMALS = 9


def rounded_desc(score: Column | str) -> Column:
    """Return a descending sort key that treats scores differing only by floating-point error as ties."""
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score * 10**RANKING_DECIMALS + 0.5).desc()


def correlation(x: str, y: str) -> Column:
    """Compute the Pearson correlation as an aggregate, or null if either column is constant."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def histogram_stddev(value: Column, count: Column) -> Column:
    """Aggregate values and their counts into a sample standard deviation, or null for one observation."""
    n, total = F.sum(count), F.sum(count * value)
    sum_of_squares = F.greatest(
        F.sum(count * value * value) - total * total / n, F.lit(0.0)
    )
    return F.sqrt(
        F.try_divide(
            F.when(F.min(value) < F.max(value), sum_of_squares).otherwise(0.0), n - 1
        )
    )


def ntile_bucket(row_number: Column, n_rows: Column, n_buckets: int) -> Column:
    """Return a row's 1-based SQL `ntile` bucket. Sizes differ by at most one, with larger buckets first."""
    base_size = F.floor(n_rows / n_buckets)
    n_large_buckets = F.pmod(n_rows, n_buckets)
    large_bucket = F.ceil(row_number / (base_size + 1))
    small_bucket = F.ceil(F.try_divide(row_number - n_large_buckets, base_size))
    return (
        F.when(large_bucket <= n_large_buckets, large_bucket)
        .otherwise(small_bucket)
        .cast("int")
    )
