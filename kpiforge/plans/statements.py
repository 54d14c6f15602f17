"""Monthly statements per product category: sales net of cancellations and refunds, and what changed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_key
from kpiforge.functions.numbers import money
from kpiforge.operators.cleaning import strip_space
from kpiforge.operators.joins import sold_lines
from kpiforge.sources.tables import read_table


def _lines(spark: SparkSession, folder: str, item_columns: tuple[str, ...], product_columns: tuple[str, ...]) -> DataFrame:
    tables = (read_table(spark, folder, name) for name in ("order_items", "shop_orders", "products"))
    return sold_lines(*tables, item_columns=item_columns, product_columns=product_columns)


def net_sales_frame(lines: DataFrame) -> DataFrame:
    """Gross, cancelled and refunded sales per month and category, and what remains of sales and profit.

    Each line is posted in the month of its order, and once more as a refund in the month in which it came
    back. Cancelled lines are never refunded. Over all months net sales add up to the price of the lines that
    were neither cancelled nor refunded.
    """
    none = F.lit(0).cast("decimal(18,4)")
    cancelled = F.coalesce(F.lower(strip_space("status")) == "cancelled", F.lit(False))
    priced = lines.select("category", "order_created_at", "returned_at", cancelled.alias("cancelled"), *(F.coalesce(c, none).alias(c) for c in ("sale_price", "cost")))

    def if_cancelled(c: str) -> Column:
        return F.when(F.col("cancelled"), F.col(c)).otherwise(none)

    ordered = F.struct(
        month_key("order_created_at").alias("Month"), F.col("sale_price").alias("gross"), if_cancelled("sale_price").alias("lost"), none.alias("refund"),
        (F.col("cost") - if_cancelled("cost")).alias("net_cost"),
    )
    refunded = F.struct(month_key("returned_at").alias("Month"), none.alias("gross"), none.alias("lost"), F.col("sale_price").alias("refund"), (-F.col("cost")).alias("net_cost"))
    postings = F.when(~F.col("cancelled") & F.col("returned_at").isNotNull(), F.array(ordered, refunded)).otherwise(F.array(ordered))
    totals = priced.select("category", F.inline(postings)).groupBy("Month", F.col("category").alias("Product_category")).agg(*(F.sum(c).alias(c) for c in ("gross", "lost", "refund", "net_cost")))
    net = F.col("gross") - F.col("lost") - F.col("refund")
    return totals.select(
        "Month", "Product_category", money("gross").alias("gross_sales"), money("lost").alias("cancelled_sales"), money("refund").alias("refunds"),
        money(net).alias("net_sales"), money("net_cost").alias("net_cost"), money(net - F.col("net_cost")).alias("net_profit"),
    )


def net_sales_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales and profit per category after cancellations and refunds."""
    return net_sales_frame(_lines(spark, folder, ("sale_price", "status", "returned_at"), ("category", "cost")))


def revenue_drivers_frame(lines: DataFrame) -> DataFrame:
    """Each category's change of revenue since its previous month with sales, split into three effects.

    * volume: more or fewer lines, at the previous average price of a line;
    * price: products sold in both months, at their changed average prices;
    * mix: the rest, from dearer or cheaper products taking a larger part.

    Lines without a price are left out. A category's first month has no effects.
    """
    priced = lines.filter("sale_price IS NOT NULL")
    by_product = priced.groupBy(month_key("order_created_at").alias("Month"), F.col("category").alias("Product_category"), "product_id").agg(
        F.sum("sale_price").alias("revenue"), F.count("*").alias("lines")
    )
    months = by_product.groupBy("Month", "Product_category").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    by_month = Window.partitionBy("Product_category").orderBy("Month")
    months = months.withColumns({f"{c}_before": F.lag(c).over(by_month) for c in ("Month", "revenue", "lines")})

    # A product belongs to one category, so its rows can be matched with the category's previous month.
    calendar = months.select("Month", F.col("Product_category").alias("of"), "Month_before")
    earlier = Window.partitionBy("Product_category", "product_id").orderBy("Month")
    seen = by_product.withColumns({f"{c}_before": F.lag(c).over(earlier) for c in ("Month", "revenue", "lines")}).withColumnRenamed("Month_before", "sold_before")
    both = seen.join(calendar, (seen["Month"] == calendar["Month"]) & seen["Product_category"].eqNullSafe(calendar["of"]) & (F.col("sold_before") == F.col("Month_before"))).drop(calendar["Month"])

    def average(suffix: str = "") -> Column:
        return F.col(f"revenue{suffix}").cast("double") / F.col(f"lines{suffix}")

    # Unchanged average prices are compared exactly, so that they give no effect at all.
    same = F.col("revenue") * F.col("lines_before") == F.col("revenue_before") * F.col("lines")
    effect = F.when(same, 0.0).otherwise(F.col("lines") * (average() - average("_before")))
    prices = both.groupBy("Month", F.col("Product_category").alias("of")).agg(F.sum(effect).alias("price"))
    joined = months.join(prices.withColumnRenamed("Month", "at"), (F.col("Month") == F.col("at")) & F.col("Product_category").eqNullSafe(F.col("of")), "left")

    change = (F.col("revenue") - F.col("revenue_before")).cast("double")
    volume = (F.col("lines") - F.col("lines_before")) * average("_before")
    price = F.when(F.col("revenue_before").isNotNull(), F.coalesce("price", F.lit(0.0)))
    return joined.select(
        "Month", "Product_category", F.round(F.col("revenue").cast("double"), 6).alias("revenue"), F.round(change, 6).alias("revenue_change"),
        F.round(volume, 6).alias("volume_effect"), F.round(price, 6).alias("price_effect"), F.round(change - volume - price, 6).alias("mix_effect"),
    )


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's monthly change of revenue, explained by volume, prices and product mix."""
    return revenue_drivers_frame(_lines(spark, folder, ("sale_price",), ("category",)))


_LINES_SQL = """
SELECT l.*, o.created_at AS ordered_at, p.category, p.cost
FROM (SELECT DISTINCT id, order_id, product_id, status, returned_at, sale_price FROM order_items) l
JOIN (SELECT DISTINCT order_id, created_at FROM shop_orders WHERE created_at IS NOT NULL) o ON o.order_id = l.order_id
JOIN products p ON p.id = l.product_id
"""

NET_SALES_STATEMENT_SQL = f"""
WITH l AS (SELECT *, coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled', false) AS cancelled,
                  coalesce(sale_price, 0) AS price, coalesce(cost, 0) AS own_cost FROM ({_LINES_SQL})),
m AS (SELECT strftime(ordered_at, '%Y-%m') AS Month, category, price AS gross, CASE WHEN cancelled THEN price ELSE 0 END AS lost,
             0 AS refund, CASE WHEN cancelled THEN 0 ELSE own_cost END AS net_cost FROM l
      UNION ALL
      SELECT strftime(returned_at, '%Y-%m'), category, 0, 0, price, -own_cost FROM l WHERE NOT cancelled AND returned_at IS NOT NULL)
SELECT Month, category AS Product_category, CAST(round(sum(gross), 2) AS DOUBLE) AS gross_sales,
       CAST(round(sum(lost), 2) AS DOUBLE) AS cancelled_sales, CAST(round(sum(refund), 2) AS DOUBLE) AS refunds,
       CAST(round(sum(gross - lost - refund), 2) AS DOUBLE) AS net_sales, CAST(round(sum(net_cost), 2) AS DOUBLE) AS net_cost,
       CAST(round(sum(gross - lost - refund - net_cost), 2) AS DOUBLE) AS net_profit
FROM m GROUP BY ALL
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH g AS (SELECT strftime(ordered_at, '%Y-%m') AS Month, category, product_id, sum(sale_price) AS revenue, count(*) AS n
           FROM ({_LINES_SQL}) WHERE sale_price IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(Month) OVER w AS month_before, lag(revenue) OVER w AS revenue_before, lag(n) OVER w AS n_before
      FROM (SELECT Month, category, sum(revenue) AS revenue, sum(n) AS n FROM g GROUP BY ALL) WINDOW w AS (PARTITION BY category ORDER BY Month)),
p AS (SELECT c.Month, c.category, sum(a.n * (a.revenue / CAST(a.n AS DOUBLE) - b.revenue / CAST(b.n AS DOUBLE))) AS price
      FROM c JOIN g a ON a.Month = c.Month AND a.category IS NOT DISTINCT FROM c.category
      JOIN g b ON b.Month = c.month_before AND b.category IS NOT DISTINCT FROM c.category AND b.product_id = a.product_id GROUP BY ALL),
e AS (SELECT c.*, CAST(c.revenue - revenue_before AS DOUBLE) AS change, (c.n - n_before) * (revenue_before / CAST(n_before AS DOUBLE)) AS volume,
             CASE WHEN revenue_before IS NOT NULL THEN coalesce(p.price, 0) END AS price
      FROM c LEFT JOIN p ON p.Month = c.Month AND p.category IS NOT DISTINCT FROM c.category)
SELECT Month, category AS Product_category, CAST(revenue AS DOUBLE) AS revenue, round(change, 6) AS revenue_change, round(volume, 6) AS volume_effect,
       round(price, 6) AS price_effect, round(change - volume - price, 6) AS mix_effect
FROM e
"""
