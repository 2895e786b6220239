"""Calendar attributes of a date column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column) -> list[Column]:
    """Day, month, year, quarter, ISO weekday, day of month and year, day name, weekend flag."""
    iso_weekday = (F.weekday(d) + 1).cast("bigint")  # Monday 1 .. Sunday 7
    return [
        F.dayofmonth(d).cast("bigint").alias("day"),
        F.month(d).cast("bigint").alias("month"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        iso_weekday.alias("dayofweek"),
        F.dayofmonth(d).cast("bigint").alias("dayofmonth"),
        F.dayofyear(d).cast("bigint").alias("dayofyear"),
        F.dayname(d).alias("dayofweekname"),
        (iso_weekday >= 6).alias("isweekend"),
    ]
