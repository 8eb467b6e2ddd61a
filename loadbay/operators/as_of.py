"""As-of joins, which match each fact to the version of a record valid on its date.

``versions`` has at most one row per key and date, so the date range bounds each window partition.
A version is valid from its date until the next version. Unmatched facts get nulls.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.operators.joins import join_dimension


def join_as_of(
    facts: DataFrame, versions: DataFrame, key: str, fact_date: str, version_date: str
) -> DataFrame:
    """Join on key and validity interval. Suited to many keys with few versions each."""
    intervals_df = versions.withColumn("_until", _next_version_date(key, version_date))
    day = F.col(fact_date)
    valid_until = F.col("_until")
    is_valid = (F.col(version_date) <= day) & (
        valid_until.isNull() | (day < valid_until)
    )
    return join_dimension(facts, intervals_df, [key], condition=is_valid).drop("_until")


def join_daily_series(
    facts: DataFrame, versions: DataFrame, key: str, fact_date: str, version_date: str
) -> DataFrame:
    """Forward-fill the versions into a daily series, then join on key and day.

    Suited to few keys with a version on most days. Each fact needs one lookup regardless of the
    series length. Facts dated after the series ends use its last day.
    """
    last_day = versions.select(F.max(version_date)).scalar()
    valid_through = F.coalesce(
        F.date_sub(_next_version_date(key, version_date), 1), last_day
    )
    daily_df = (
        versions.withColumn("_through", valid_through)
        .withColumn("_day", F.explode(F.sequence(version_date, "_through")))
        .drop("_through")
    )
    day = F.when(F.col(fact_date).isNotNull(), F.least(fact_date, last_day))
    return join_dimension(facts.withColumn("_day", day), daily_df, [key, "_day"]).drop(
        "_day"
    )


def _next_version_date(key: str, version_date: str) -> Column:
    return F.lead(version_date).over(Window.partitionBy(key).orderBy(version_date))
