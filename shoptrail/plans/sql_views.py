"""Reports in Spark SQL over named views.

The inputs are registered as temporary views under their table names, and the
regional report is stated in SQL, as an analyst would write it in a notebook.
The log is counted down to one row per city and product before anything is
joined to it, and cities are only looked at for the products that lead an area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.text import PERCENT_PATTERN
from shoptrail.operators.regions import OTHER_LABEL, TOP_CITIES, TOP_PRODUCTS
from shoptrail.sources.tables import Tables

# Clicks of each product name in each city; products that share a name merge.
CITY_CLICKS = """
    WITH counted AS (
      SELECT city_id, click_product_id AS product_id, count(*) AS clicks
      FROM user_visit_action WHERE click_product_id > -1
      GROUP BY city_id, click_product_id)
    SELECT area, product_name, city_name, sum(clicks) AS clicks
    FROM counted JOIN city_info USING (city_id) JOIN product_info USING (product_id)
    GROUP BY area, product_name, city_name"""

LEADING_PRODUCTS = f"""
    SELECT area, product_name, click_count
    FROM (SELECT *, rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS place
          FROM (SELECT area, product_name, sum(clicks) AS click_count
                FROM city_clicks GROUP BY area, product_name))
    WHERE place <= {TOP_PRODUCTS}"""

# Cities sort by falling clicks, so their counts are kept with a minus sign.
LEADERS_WITH_CITIES = f"""
    WITH cities AS (
      SELECT l.area, l.product_name, l.click_count,
             array_sort(collect_list(struct(-c.clicks AS minus, c.city_name AS city))
                        FILTER (WHERE c.city_name IS NOT NULL)) AS named
      FROM leading_products l JOIN city_clicks c
        ON l.area = c.area AND l.product_name <=> c.product_name
      GROUP BY l.area, l.product_name, l.click_count),
    shares AS (
      SELECT *, slice(named, 1, {TOP_CITIES}) AS top,
             aggregate(named, 0L, (n, c) -> n - c.minus) AS total
      FROM cities)
    SELECT area, product_name, click_count,
           array_join(transform(
             array_append(
               transform(top, c -> struct(c.city AS label, -c.minus / total AS share)),
               struct('{OTHER_LABEL}' AS label,
                      CASE WHEN total = 0 THEN 1D
                           ELSE aggregate(top, total, (n, c) -> n + c.minus) / total END AS share)),
             s -> concat(s.label, ':', format_number(s.share, '{PERCENT_PATTERN}'))), ',') AS remark
    FROM shares"""


def named_views(spark: SparkSession, folder: str) -> DataFrame:
    """The regional top-3 report in SQL over views of the input tables."""
    Tables.of(spark, folder).register_views(["user_visit_action", "city_info", "product_info"])
    spark.sql(CITY_CLICKS).createOrReplaceTempView("city_clicks")
    spark.sql(LEADING_PRODUCTS).createOrReplaceTempView("leading_products")
    return spark.sql(LEADERS_WITH_CITIES)
