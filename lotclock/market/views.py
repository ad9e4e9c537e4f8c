"""Temporary SQL views over historical and active listings, for analysts."""

from pyspark.sql import DataFrame, SparkSession

from lotclock.sources.feeds import HISTORY
from lotclock.warehouse import Warehouse

SUPPLY_BY_MARKET_AND_MAKE_SQL = """
    WITH sold AS (
        SELECT dma_code, make_id, count(*) AS n_sold, avg(days) AS mean_days
        FROM eligible_sales
        GROUP BY dma_code, make_id
    ),
    stock AS (
        SELECT dma_code, make_id, count(DISTINCT vehicle_id) AS n_on_sale
        FROM listed_active_rows
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM active_rows)
            AND vehicle_id IS NOT NULL
            AND dma_code IS NOT NULL
        GROUP BY dma_code, make_id
    )
    SELECT
        dma_code,
        make_id,
        coalesce(n_sold, 0) AS n_sold,
        mean_days,
        coalesce(n_on_sale, 0) AS n_on_sale,
        coalesce(n_on_sale, 0) / n_sold AS stock_per_sale
    FROM sold FULL JOIN stock USING (dma_code, make_id)
"""


def register_views(warehouse: Warehouse) -> None:
    """Register session-scoped temporary views over a warehouse.

    ``history_records`` and ``active_rows`` are unfiltered. ``eligible_sales`` holds the records
    used to train and test models. ``listed_active_rows`` is filtered to allowed makes and years.
    """
    columns = ["line_id", "feed_date", *HISTORY.positions]
    active = warehouse.table("active_listings")
    codes = warehouse.codes
    views = {
        "history_records": warehouse.history.records().select(*columns),
        "eligible_sales": warehouse.sales().select(*columns),
        "active_rows": active,
        "listed_active_rows": active.filter(
            codes.listed("make_id") & codes.listed("model_year")
        ),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def query_views(spark: SparkSession, data_dir: str, sql: str) -> DataFrame:
    """Run a Spark SQL query against the views created by :func:`register_views`."""
    register_views(Warehouse(spark, data_dir))
    return spark.sql(sql)


def market_supply_from_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest inventory with historical sales, per market and make."""
    return query_views(spark, data_dir, SUPPLY_BY_MARKET_AND_MAKE_SQL)
