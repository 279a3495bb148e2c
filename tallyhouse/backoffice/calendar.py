"""Build the date dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tallyhouse.sinks.table import Table
from tallyhouse.sinks.warehouse import Warehouse
from tallyhouse.sources.lake import Lake

CALENDAR_START = date(2022, 1, 1)
# Maps each formatted date column to its ``date_format`` pattern.
DATE_FORMATS = {
    "date_nk_usa": "MM/dd/yy",
    "date_code": "yyyyMMdd",
    "date_year_num": "yyyy",
    "date_month_num": "MM",
    "date_month_name": "MMMM",
    "date_month_name_short": "MMM",
    "year_month_nk": "yyyy-MM",
    "year_month_code": "yyyyMM",
    "year_month_name_short": "yyyy-MMM",
}


def build_calendar(
    lake: Lake,
    warehouse: Warehouse,
    *,
    run_date: date | None = None,
    start: date = CALENDAR_START,
) -> Table:
    """Rebuild the date dimension through ``run_date``, which defaults to the date of the latest order message."""
    if run_date:
        end_date_df = lake.spark.range(1).select(lit(run_date).alias("last_day"))
    else:
        end_date_df = lake.messages().selectExpr("date(max(modified_at)) AS last_day")
    table = warehouse.table("dim_dates")
    table.replace(build_date_dimension(start, end_date_df))
    return table


def build_date_dimension(start: date, end_date_df: DataFrame) -> DataFrame:
    """Return one row of date attributes per day from ``start`` through ``end_date_df.last_day``.

    ``date_week_num`` counts Mondays within the calendar year, so a year can begin in week ``00``.
    """
    date_col = explode(sequence(lit(start), "last_day"))
    dates_df = end_date_df.where(col("last_day") >= start).select(
        date_col.alias("date_nk")
    )
    return dates_df.selectExpr(
        "date_nk",
        *(
            f"date_format(date_nk, '{pattern}') AS {name}"
            for name, pattern in DATE_FORMATS.items()
        ),
        "lpad((dayofyear(date_nk) + 6 - weekday(date_nk)) div 7, 2, '0') AS date_week_num",
        "lpad(weekofyear(date_nk), 2, '0') AS date_week_num_iso",
        "date_year_num || '-' || date_week_num AS year_week_nk",
    )
