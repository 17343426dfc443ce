"""Forward fill and as-of joins for time series with one row per date, valid until the next date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup


def forward_fill_daily(series: DataFrame, date_col: str, day_col: str) -> DataFrame:
    """Forward-fill the series to one row per day in `day_col`, ending on its last date.

    The next date is looked up within the same year, falling back to the first date of a later year.
    Both the window partitions and the result size are therefore bounded by the number of calendar days.
    """
    year_starts = series.groupBy(F.year(date_col)).agg(F.min(date_col).alias("start"))
    later_starts = F.filter("_year_starts", lambda start: start > F.col(date_col))
    next_in_year = F.lead(date_col).over(
        Window.partitionBy(F.year(date_col)).orderBy(date_col)
    )
    last_day = F.date_sub(F.coalesce("_next", F.array_min(later_starts)), 1)
    return (
        series.withColumn("_next", next_in_year)
        .withColumn("_year_starts", year_starts.agg(F.collect_list("start")).scalar())
        .select(
            *series.columns,
            F.explode(F.sequence(date_col, F.coalesce(last_day, date_col))).alias(
                day_col
            )
        )
    )


def join_as_of(
    df: DataFrame, series: DataFrame, as_of_col: str, date_col: str
) -> DataFrame:
    """Left join each row to the latest series row dated on or before its `as_of_col`."""
    last_date = series.agg(F.max(date_col)).scalar()
    lookup_date = F.when(F.col(as_of_col) > last_date, last_date).otherwise(
        F.col(as_of_col)
    )
    daily_series = forward_fill_daily(series, date_col, "_day")
    return lookup(
        df.withColumn("_day", lookup_date), daily_series, ["_day"], "left"
    ).drop("_day")
