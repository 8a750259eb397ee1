"""Calendar feed generation: one row per day with ISO week, weekday and local names.

Days come from ``sequence`` over the date range, so the table is produced on
the executors; the holiday list is a small table joined by day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions import columns as C
from tellerflow.operators.keys import bounded_broadcast


def holidays_from_calendar(calendar_days: DataFrame) -> DataFrame:
    """Days whose holiday flag reads 'true' in any letter case."""
    return (calendar_days.filter(C.text_to_bool("is_holiday"))
            .select(C.parse_date("full_date").alias("day")).distinct())


def gen_calendar(spark: SparkSession, start: _dt.date, end: _dt.date,
                 holidays: DataFrame) -> DataFrame:
    """The calendar feed for ``start``..``end`` inclusive, with typed flags."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("day"))
    months = F.array(*[F.lit(m) for m in C.MONTH_NAMES_ID])
    weekdays = F.array(*[F.lit(d) for d in C.DAY_NAMES_ID])
    dow = C.iso_weekday("day")
    marked = days.join(bounded_broadcast(holidays.withColumn("_h", F.lit(True))), "day", "left")
    return marked.select(
        C.date_key("day").alias("date_id"),
        F.col("day").alias("full_date"),
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.element_at(months, F.month("day")).alias("month_name"),
        F.weekofyear("day").alias("week_of_year"),
        F.dayofmonth("day").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.element_at(weekdays, dow).alias("day_name"),
        dow.isin(6, 7).alias("is_weekend"),
        F.coalesce(F.col("_h"), F.lit(False)).alias("is_holiday"),
    )


GEN_CALENDAR_SQL = """
WITH h AS (SELECT DISTINCT CAST(full_date AS DATE) AS day FROM calendar_days
           WHERE lower(is_holiday) = 'true'),
d AS (SELECT CAST(generate_series AS DATE) AS day
      FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY))
SELECT CAST(strftime(d.day, '%Y%m%d') AS INTEGER) AS date_id, d.day AS full_date,
       CAST(year(d.day) AS INTEGER) AS year, CAST(quarter(d.day) AS INTEGER) AS quarter,
       CAST(month(d.day) AS INTEGER) AS month,
       ['Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni', 'Juli', 'Agustus', 'September',
        'Oktober', 'November', 'Desember'][month(d.day)] AS month_name,
       CAST(weekofyear(d.day) AS INTEGER) AS week_of_year,
       CAST(day(d.day) AS INTEGER) AS day_of_month, CAST(isodow(d.day) AS INTEGER) AS day_of_week,
       ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(d.day)] AS day_name,
       isodow(d.day) IN (6, 7) AS is_weekend, h.day IS NOT NULL AS is_holiday
FROM d LEFT JOIN h USING (day)
"""
