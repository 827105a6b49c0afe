"""Sales reports over brand purchases."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.session import new_run_dir
from tidemark.sources import io
from tidemark.sources.tables import read_table

REPORT_DDL = ("category string, month date, revenue decimal(20,2), previous_month decimal(20,2), "
              "previous_year decimal(20,2), change_pct decimal(30,2)")


def year_over_year(purchases: DataFrame) -> DataFrame:
    """Monthly revenue per category beside the month before and the same month a year
    earlier, months without sales included."""
    sold = (purchases.where("amount is not null").groupBy("category", F.trunc("sale_date", "month").alias("month"))
            .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue")))
    grid = (sold.groupBy("category").agg(F.min("month").alias("first"), F.max("month").alias("last"))
            .select("category", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")))
    order = Window.partitionBy("category").orderBy("month")
    return (grid.join(sold, ["category", "month"], "left")
            .withColumn("revenue", F.coalesce("revenue", F.lit(0).cast("decimal(20,2)")))
            .withColumn("previous_month", F.lag("revenue", 1).over(order))
            .withColumn("previous_year", F.lag("revenue", 12).over(order))
            .withColumn("change_pct", F.expr("""cast(round(100 * (revenue - previous_year) / nullif(previous_year, 0), 2)
                                             as decimal(30,2))""")))


def publish_report(report: DataFrame, table: str, location: str) -> DataFrame:
    """Fill a report table, created if missing, from a staging table that is dropped again."""
    spark, staging = report.sparkSession, f"{table}_staging_{uuid.uuid4().hex}"
    io.create_table(spark, table, REPORT_DDL, location=location)
    io.sink_table(report, staging, f"{location}_staging")
    try:
        io.insert_rows(spark.table(staging), table, overwrite=True)
    finally:
        io.drop_table(spark, staging)
    return spark.table(table)


def year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "year-over-year")
    table = "purchase_year_over_year_" + run.rsplit("/", 1)[-1]
    return publish_report(year_over_year(read_table(spark, data_dir, "brand_purchases")), table, f"{run}/report")


PURCHASE_YEAR_OVER_YEAR_SQL = """
WITH s AS (SELECT category, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(amount) AS revenue
           FROM brand_purchases WHERE amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT category, min(month) AS a, max(month) AS z FROM s GROUP BY 1),
g AS (SELECT category, CAST(unnest(generate_series(a, z, INTERVAL 1 MONTH)) AS DATE) AS month FROM r),
f AS (SELECT g.category, g.month, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS revenue FROM g LEFT JOIN s USING (category, month)),
l AS (SELECT *, lag(revenue) OVER w AS previous_month, lag(revenue, 12) OVER w AS previous_year
      FROM f WINDOW w AS (PARTITION BY category ORDER BY month))
SELECT *, CAST(round(100 * CAST(revenue - previous_year AS DOUBLE) / nullif(CAST(previous_year AS DOUBLE), 0), 2) AS DECIMAL(30,2)) AS change_pct FROM l
"""
