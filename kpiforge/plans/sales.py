"""Monthly sales KPIs: revenue, lines, cost, profit and growth per reporting dimension.

All reports here start from :func:`kpiforge.operators.joins.sold_lines`: order lines
counted once per line id, attributed to a placed order (one per order_id, with an
order time) and a known product. Periods follow the order time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_from_number, month_key, month_number, week_start, year_label
from kpiforge.functions.numbers import growth_label, growth_value, money, percent_value
from kpiforge.operators.joins import broadcast_if_small, sold_lines
from kpiforge.operators.periods import dimension_kpis, period_totals, rounded_kpis, with_growth
from kpiforge.plans import sqltext as q
from kpiforge.sources.tables import read_table


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def _lines(spark: SparkSession, folder: str, product_columns=("category", "cost"), item_columns=("sale_price",),
           order_columns=("created_at",)) -> DataFrame:
    items, orders, products = _tables(spark, folder, "order_items", "shop_orders", "products")
    return sold_lines(items, orders, products, item_columns=item_columns, order_columns=order_columns,
                      product_columns=product_columns)


# ---------------------------------------------------------------------------------
# category_kpis: the flagship report
# ---------------------------------------------------------------------------------

def category_kpis_frame(lines: DataFrame) -> DataFrame:
    """Monthly KPIs per product category from sold lines.

    One row per order month and category as stored (NULL is a category). TPV and
    Total_cost are exact sums rounded half away from zero to cents; TPO counts lines;
    profit and its ratio to cost come from the rounded totals; growth labels compare
    with the category's previous month that has a row (empty months are skipped).
    Rows are sorted by category, year and month.
    """
    t = F.col("order_created_at")
    totals = period_totals(
        lines, [month_key(t).alias("Month"), year_label(t).alias("Year"), F.col("category").alias("Product_category")]
    ).withColumn("tpv", F.round("tpv", 2))
    grown = with_growth(
        rounded_kpis(totals), ["Product_category"], ["Year", "Month"], {"tpv": "Revenue_growth", "tpo": "Order_growth"}
    )
    return grown.select(
        "Month",
        "Year",
        "Product_category",
        money("tpv").alias("TPV"),
        F.col("tpo").alias("TPO"),
        "Revenue_growth",
        "Order_growth",
        money("total_cost").alias("Total_cost"),
        "Total_profit",
        "Profit_to_cost_ratio",
    ).orderBy(F.col("Product_category").asc_nulls_first(), "Year", "Month")


def category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, line count, growth, cost and profit per product category."""
    return category_kpis_frame(_lines(spark, folder))


CATEGORY_KPIS_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders WHERE created_at IS NOT NULL),
l AS (SELECT DISTINCT id, order_id, product_id, sale_price FROM order_items),
j AS (SELECT strftime(o.created_at, '%Y-%m') AS Month, strftime(o.created_at, '%Y') AS Year,
             p.category AS Product_category, l.sale_price, p.cost
      FROM l JOIN o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.id),
g AS (SELECT Month, Year, Product_category, round(sum(sale_price), 2) AS tpv, count(*) AS tpo,
             round(sum(cost), 2) AS cost FROM j GROUP BY ALL),
w AS (SELECT *, lag(tpv) OVER (PARTITION BY Product_category ORDER BY Year, Month) AS ptpv,
             lag(tpo) OVER (PARTITION BY Product_category ORDER BY Year, Month) AS ptpo FROM g)
SELECT Month, Year, Product_category, CAST(tpv AS DOUBLE) AS TPV, tpo AS TPO,
       {rev} AS Revenue_growth, {ord} AS Order_growth,
       CAST(cost AS DOUBLE) AS Total_cost, CAST(tpv - cost AS DOUBLE) AS Total_profit,
       {ratio} AS Profit_to_cost_ratio
FROM w
""".format(
    rev=q.growth_label("tpv", "ptpv"),
    ord=q.growth_label("tpo", "ptpo"),
    ratio=q.ratio_value("tpv - cost", "cost"),
)

# Lines of the corrected reports, as SQL: one per id, placed order, known product.
_LINES_SQL = """
SELECT l.id, l.order_id, l.product_id, l.sale_price, l.returned_at, o.created_at AS order_created_at,
       o.user_id AS order_user_id, p.category, p.cost, p.retail_price, p.department, p.brand, p.distribution_center_id
FROM (SELECT DISTINCT * FROM order_items) l
JOIN (SELECT DISTINCT * FROM shop_orders WHERE created_at IS NOT NULL) o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.id
"""


def category_kpis_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the monthly category KPI report and export it as a sorted CSV folder.

    Rows are sorted by category (NULL first), year and month; the folder has a header
    row, empty fields for NULL and numbers without exponent. A rerun replaces the
    folder. The rows are read back, counted against the report and returned sorted.
    """
    from kpiforge.session import job_folder
    from kpiforge.sources.sinks import write_csv_sorted

    target = out or job_folder(spark, "category_kpis_export", "latest")
    report = category_kpis(spark, folder)
    return write_csv_sorted(report, target, [F.col("Product_category").asc_nulls_first(), "Year", "Month"])


def _dimension_report(spark: SparkSession, folder: str, dim: str, name: str, product_columns) -> DataFrame:
    lines = _lines(spark, folder, product_columns=product_columns)
    return dimension_kpis(lines, month_key("order_created_at"), F.col(dim), name)


def department_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, lines, cost, profit and growth per department."""
    return _dimension_report(spark, folder, "department", "department", ("department", "cost"))


def brand_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, lines, cost, profit and growth per brand."""
    return _dimension_report(spark, folder, "brand", "brand", ("brand", "cost"))


def distribution_center_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, lines, cost, profit and growth per distribution center."""
    return _dimension_report(
        spark, folder, "distribution_center_id", "distribution_center_id", ("distribution_center_id", "cost")
    )


def _shopper_dimension_report(spark: SparkSession, folder: str, attribute: str) -> DataFrame:
    """KPIs per attribute of the ordering shopper; orders without a known shopper drop out.

    Shoppers grow with the data, so they are joined by a shuffle on the shopper id
    after the lines are reduced to the columns needed.
    """
    lines = _lines(spark, folder, product_columns=("cost",), order_columns=("created_at", "user_id"))
    shoppers = read_table(spark, folder, "shoppers", "id", attribute).withColumnRenamed("id", "order_user_id")
    j = lines.join(shoppers, "order_user_id")
    return dimension_kpis(j, month_key("order_created_at"), F.col(attribute), attribute)


def country_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, lines, cost, profit and growth per shopper country."""
    return _shopper_dimension_report(spark, folder, "country")


def traffic_source_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, lines, cost, profit and growth per shopper sign-up channel."""
    return _shopper_dimension_report(spark, folder, "traffic_source")


def _dimension_sql(dim_expr: str, name: str, source: str = "j") -> str:
    return """
WITH j AS ({lines}),
s AS (SELECT j.*, sh.country, sh.traffic_source FROM j JOIN shoppers sh ON j.order_user_id = sh.id),
g AS (SELECT strftime(order_created_at, '%Y-%m') AS Month, {dim} AS {name}, round(sum(sale_price), 2) AS tpv,
             count(*) AS tpo, round(sum(cost), 2) AS cost FROM {source} GROUP BY ALL),
w AS (SELECT *, lag(tpv) OVER (PARTITION BY {name} ORDER BY Month) AS ptpv FROM g)
SELECT Month, {name}, CAST(tpv AS DOUBLE) AS TPV, tpo AS TPO, CAST(cost AS DOUBLE) AS Total_cost,
       CAST(tpv - cost AS DOUBLE) AS Total_profit, {growth} AS Revenue_growth
FROM w
""".format(lines=_LINES_SQL, dim=dim_expr, name=name, source=source, growth=q.growth_label("tpv", "ptpv"))


DEPARTMENT_KPIS_SQL = _dimension_sql("department", "department")
BRAND_KPIS_SQL = _dimension_sql("brand", "brand")
DISTRIBUTION_CENTER_KPIS_SQL = _dimension_sql("distribution_center_id", "distribution_center_id")
COUNTRY_KPIS_SQL = _dimension_sql("country", "country", source="s")
TRAFFIC_SOURCE_KPIS_SQL = _dimension_sql("traffic_source", "traffic_source", source="s")


def category_kpis_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category KPIs on a full calendar: every month between the first and the
    last line month for every category with a line; empty months read 0 and growth
    compares with the calendar's previous month.

    The calendar is generated from the month range and crossed with the distinct
    categories; both come from the small month-by-category totals (months are bounded
    by the time span, categories by the catalog), so the frame stays small whatever
    the number of lines. The totals are then left-joined onto that frame.
    """
    return _calendar(_lines(spark, folder))


def _calendar(lines: DataFrame) -> DataFrame:
    totals = period_totals(
        lines, [month_number("order_created_at").alias("m"), F.col("category").alias("Product_category")]
    )
    # One row holding the month range and the set of categories (bounded by the
    # catalog), exploded into the calendar frame: months x categories is the output.
    axis = totals.agg(
        F.min("m").alias("lo"), F.max("m").alias("hi"), F.collect_set(F.struct("Product_category")).alias("cats")
    )
    frame = axis.select(F.explode("cats").alias("c"), "lo", "hi").select(
        F.col("c.Product_category").alias("Product_category"), F.explode(F.sequence("lo", "hi")).alias("m")
    )
    cond = (frame["m"] == totals["m"]) & frame["Product_category"].eqNullSafe(totals["Product_category"])
    j = frame.join(totals, cond, "left").select(
        frame["m"], frame["Product_category"], "tpv", "tpo", "total_cost"
    )
    zero = F.lit(0).cast("decimal(28,4)")
    filled = j.select(
        "m",
        "Product_category",
        F.when(F.col("tpo").isNull(), zero).otherwise(F.round("tpv", 2)).alias("tpv"),
        F.coalesce("tpo", F.lit(0)).cast("long").alias("tpo"),
        F.when(F.col("tpo").isNull(), zero).otherwise(F.round("total_cost", 2)).alias("total_cost"),
    )
    w = Window.partitionBy("Product_category").orderBy("m")
    return filled.withColumn("ptpv", F.lag("tpv").over(w)).select(
        month_from_number("m").alias("Month"),
        "Product_category",
        money("tpv").alias("TPV"),
        F.col("tpo").alias("TPO"),
        money("total_cost").alias("Total_cost"),
        money(F.col("tpv") - F.col("total_cost")).alias("Total_profit"),
        growth_label(F.col("tpv"), F.col("ptpv")).alias("Revenue_growth"),
    )


CATEGORY_KPIS_CALENDAR_SQL = """
WITH j AS ({lines}),
g AS (SELECT year(order_created_at) * 12 + month(order_created_at) - 1 AS m, category AS Product_category,
             round(sum(sale_price), 2) AS tpv, count(*) AS tpo, round(sum(cost), 2) AS cost FROM j GROUP BY ALL),
months AS (SELECT unnest(range((SELECT min(m) FROM g), (SELECT max(m) FROM g) + 1)) AS m),
cats AS (SELECT DISTINCT Product_category FROM g),
f AS (SELECT months.m, cats.Product_category,
             CASE WHEN g.tpo IS NULL THEN 0 ELSE g.tpv END AS tpv, coalesce(g.tpo, 0) AS tpo,
             CASE WHEN g.tpo IS NULL THEN 0 ELSE g.cost END AS cost
      FROM months CROSS JOIN cats
      LEFT JOIN g ON g.m = months.m AND g.Product_category IS NOT DISTINCT FROM cats.Product_category),
w AS (SELECT *, lag(tpv) OVER (PARTITION BY Product_category ORDER BY m) AS ptpv FROM f)
SELECT printf('%04d-%02d', m // 12, m % 12 + 1) AS Month, Product_category, CAST(tpv AS DOUBLE) AS TPV,
       CAST(tpo AS BIGINT) AS TPO, CAST(cost AS DOUBLE) AS Total_cost, CAST(tpv - cost AS DOUBLE) AS Total_profit,
       {growth} AS Revenue_growth
FROM w
""".format(lines=_LINES_SQL, growth=q.growth_label("tpv", "ptpv"))


def category_kpis_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly category revenue and lines against the same month one year earlier."""
    lines = _lines(spark, folder)
    totals = period_totals(
        lines, [month_number("order_created_at").alias("m"), F.col("category").alias("Product_category")], cost=None
    ).withColumn("tpv", F.round("tpv", 2))
    prior = totals.select(
        (F.col("m") + 12).alias("m"), F.col("Product_category").alias("p_cat"),
        F.col("tpv").alias("p_tpv"), F.col("tpo").alias("p_tpo"),
    )
    cond = (totals["m"] == prior["m"]) & totals["Product_category"].eqNullSafe(prior["p_cat"])
    j = totals.join(prior, cond, "left")
    return j.select(
        month_from_number(totals["m"]).alias("Month"),
        "Product_category",
        money("tpv").alias("TPV"),
        F.col("tpo").alias("TPO"),
        money("p_tpv").alias("TPV_prior_year"),
        F.col("p_tpo").alias("TPO_prior_year"),
        growth_value(F.col("tpv"), F.col("p_tpv")).alias("yoy_growth"),
    )


CATEGORY_KPIS_YOY_SQL = """
WITH j AS ({lines}),
g AS (SELECT year(order_created_at) * 12 + month(order_created_at) - 1 AS m, category AS Product_category,
             round(sum(sale_price), 2) AS tpv, count(*) AS tpo FROM j GROUP BY ALL)
SELECT printf('%04d-%02d', g.m // 12, g.m % 12 + 1) AS Month, g.Product_category, CAST(g.tpv AS DOUBLE) AS TPV,
       g.tpo AS TPO, CAST(p.tpv AS DOUBLE) AS TPV_prior_year, p.tpo AS TPO_prior_year,
       {growth} AS yoy_growth
FROM g LEFT JOIN g p ON p.m = g.m - 12 AND p.Product_category IS NOT DISTINCT FROM g.Product_category
""".format(lines=_LINES_SQL, growth=q.growth_value("g.tpv", "p.tpv"))


def weekly_category_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue, lines, cost and profit per category; weeks start on Monday."""
    lines = _lines(spark, folder)
    totals = period_totals(
        lines, [week_start("order_created_at").alias("week_start"), F.col("category").alias("Product_category")]
    )
    return totals.select(
        "week_start",
        "Product_category",
        money("tpv").alias("TPV"),
        F.col("tpo").alias("TPO"),
        money("total_cost").alias("Total_cost"),
        money(F.round("tpv", 2) - F.round("total_cost", 2)).alias("Total_profit"),
    )


WEEKLY_CATEGORY_KPIS_SQL = """
WITH j AS ({lines})
SELECT CAST(date_trunc('week', order_created_at) AS DATE) AS week_start, category AS Product_category,
       CAST(round(sum(sale_price), 2) AS DOUBLE) AS TPV, count(*) AS TPO,
       CAST(round(sum(cost), 2) AS DOUBLE) AS Total_cost,
       CAST(round(sum(sale_price), 2) - round(sum(cost), 2) AS DOUBLE) AS Total_profit
FROM j GROUP BY ALL
""".format(lines=_LINES_SQL)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's share of its month's revenue, in percent (exact, rounded)."""
    lines = _lines(spark, folder)
    totals = period_totals(
        lines, [month_key("order_created_at").alias("Month"), F.col("category").alias("Product_category")], cost=None
    ).withColumn("tpv", F.coalesce("tpv", F.lit(0).cast("decimal(28,4)")))
    month_total = F.sum("tpv").over(Window.partitionBy("Month"))
    return totals.select(
        "Month", "Product_category", money("tpv").alias("TPV"), percent_value(F.col("tpv"), month_total).alias("share_pct")
    )


CATEGORY_REVENUE_SHARE_SQL = """
WITH j AS ({lines}),
g AS (SELECT strftime(order_created_at, '%Y-%m') AS Month, category AS Product_category,
             coalesce(sum(sale_price), 0) AS tpv FROM j GROUP BY ALL)
SELECT Month, Product_category, CAST(round(tpv, 2) AS DOUBLE) AS TPV,
       {share} AS share_pct
FROM g
""".format(lines=_LINES_SQL, share=q.pct_value("tpv", "sum(tpv) OVER (PARTITION BY Month)"))


def kpi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue and lines with subtotals by department and category.

    level 0 = month, department and category; 1 = month and department; 2 = month;
    3 = grand total. One ROLLUP aggregation computes all four levels in a single
    shuffle of partial sums.
    """
    lines = _lines(spark, folder, product_columns=("category", "department"))
    g = lines.rollup(
        month_key("order_created_at").alias("Month"), F.col("department"), F.col("category").alias("Product_category")
    ).agg(F.sum("sale_price").alias("tpv"), F.count(F.lit(1)).alias("TPO"), F.grouping_id().alias("gid"))
    level = (
        F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2).otherwise(3).cast("int")
    )
    return g.select(level.alias("level"), "Month", "department", "Product_category", money("tpv").alias("TPV"), "TPO")


KPI_ROLLUP_SQL = """
WITH j AS ({lines})
SELECT CAST(CASE grouping(strftime(order_created_at, '%Y-%m'), department, category)
              WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       strftime(order_created_at, '%Y-%m') AS Month, department, category AS Product_category,
       CAST(round(sum(sale_price), 2) AS DOUBLE) AS TPV, count(*) AS TPO
FROM j GROUP BY ROLLUP (strftime(order_created_at, '%Y-%m'), department, category)
""".format(lines=_LINES_SQL)


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly share of sold lines that were returned, per category, with returned revenue."""
    lines = _lines(spark, folder, item_columns=("sale_price", "returned_at"))
    returned = F.col("returned_at").isNotNull()
    g = lines.groupBy(
        F.year("order_created_at").cast("long").alias("Year"), F.col("category").alias("Product_category")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(returned, 1)).alias("returned_lines"),
        F.sum(F.when(returned, F.col("sale_price"))).alias("rev"),
    )
    return g.select(
        "Year", "Product_category", "lines", "returned_lines",
        percent_value("returned_lines", "lines").alias("return_rate_pct"),
        F.coalesce(money("rev"), F.lit(0.0)).alias("returned_revenue"),
    )


RETURN_RATE_BY_CATEGORY_SQL = """
WITH j AS ({lines}),
g AS (SELECT CAST(year(order_created_at) AS BIGINT) AS Year, category AS Product_category, count(*) AS lines,
             count(returned_at) AS returned_lines,
             coalesce(sum(CASE WHEN returned_at IS NOT NULL THEN sale_price END), 0) AS rev FROM j GROUP BY ALL)
SELECT Year, Product_category, lines, returned_lines, {pct} AS return_rate_pct,
       CAST(round(rev, 2) AS DOUBLE) AS returned_revenue
FROM g
""".format(lines=_LINES_SQL, pct=q.pct_value("returned_lines", "lines"))


def discount_depth_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of discounted lines and mean discount depth per category.

    Each line's depth ``100 * (list - sale) / list`` is an exact 18-place decimal, so
    the mean does not depend on floating-point summation order.
    """
    lines = _lines(spark, folder, product_columns=("category", "retail_price")).filter(
        F.col("sale_price").isNotNull()
    )
    r, s_ = F.col("retail_price"), F.col("sale_price")
    depth = F.try_divide(((r - s_) * F.lit(1_000_000)).cast("decimal(20,0)"), (r * F.lit(10_000)).cast("decimal(20,0)"))
    g = lines.groupBy(month_key("order_created_at").alias("Month"), F.col("category").alias("Product_category")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s_ < r, 1)).alias("discounted_lines"),
        F.sum(depth).alias("depth_sum"),
        F.count(depth).alias("depth_n"),
        F.sum(r).alias("list_rev"),
        F.sum(s_).alias("sale_rev"),
    )
    avg = F.round(F.try_divide(F.col("depth_sum"), F.col("depth_n").cast("decimal(20,0)")), 2).cast("double")
    return g.select(
        "Month", "Product_category", "lines", "discounted_lines", avg.alias("avg_discount_pct"),
        money("list_rev").alias("list_revenue"), money("sale_rev").alias("sale_revenue"),
    )


DISCOUNT_DEPTH_BY_CATEGORY_SQL = """
WITH j AS ({lines}),
d AS (SELECT *, CASE WHEN retail_price <> 0 THEN
        CAST((retail_price - sale_price) * 100 AS DECIMAL(38,18)) / retail_price END AS depth
      FROM j WHERE sale_price IS NOT NULL)
SELECT strftime(order_created_at, '%Y-%m') AS Month, category AS Product_category, count(*) AS lines,
       count(CASE WHEN sale_price < retail_price THEN 1 END) AS discounted_lines,
       round(avg(depth), 2) AS avg_discount_pct,
       CAST(round(sum(retail_price), 2) AS DOUBLE) AS list_revenue,
       CAST(round(sum(sale_price), 2) AS DOUBLE) AS sale_revenue
FROM d GROUP BY ALL
""".format(lines=_LINES_SQL)


def running_revenue_ytd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue and lines with running year-to-date totals.

    Lines are first summed per day; the running total is a window over the daily
    rows of one year (at most 366 rows per window partition).
    """
    lines = _lines(spark, folder, product_columns=())
    daily = lines.groupBy(F.to_date("order_created_at").alias("day")).agg(
        F.coalesce(F.sum("sale_price"), F.lit(0).cast("decimal(28,4)")).alias("rev"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        money("rev").alias("revenue"),
        money(F.sum("rev").over(w)).alias("ytd_revenue"),
        "lines",
        F.sum("lines").over(w).alias("ytd_lines"),
    )


RUNNING_REVENUE_YTD_SQL = """
WITH j AS ({lines}),
d AS (SELECT CAST(order_created_at AS DATE) AS day, coalesce(sum(sale_price), 0) AS rev, count(*) AS lines
      FROM j GROUP BY 1)
SELECT day, CAST(round(rev, 2) AS DOUBLE) AS revenue,
       CAST(round(sum(rev) OVER w, 2) AS DOUBLE) AS ytd_revenue, lines, CAST(sum(lines) OVER w AS BIGINT) AS ytd_lines
FROM d WINDOW w AS (PARTITION BY year(day) ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
""".format(lines=_LINES_SQL)


def top_products_by_category(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best-selling products by revenue per category and year.

    Ranked on exact revenue, ties by smaller product id. Revenue is aggregated per
    product first, so each ranking window holds at most one row per catalog product.
    """
    lines = _lines(spark, folder)
    per_product = lines.groupBy(
        F.year("order_created_at").cast("long").alias("Year"), F.col("category").alias("Product_category"), "product_id"
    ).agg(F.coalesce(F.sum("sale_price"), F.lit(0).cast("decimal(28,4)")).alias("rev"), F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("Year", "Product_category").orderBy(F.col("rev").desc(), F.col("product_id").asc())
    ranked = per_product.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("Year", "Product_category", "rank", "product_id", money("rev").alias("revenue"), "lines")


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH j AS ({lines}),
p AS (SELECT CAST(year(order_created_at) AS BIGINT) AS Year, category AS Product_category, product_id,
             coalesce(sum(sale_price), 0) AS rev, count(*) AS lines FROM j GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Year, Product_category ORDER BY rev DESC, product_id) AS INTEGER)
             AS rank FROM p)
SELECT Year, Product_category, rank, product_id, CAST(round(rev, 2) AS DOUBLE) AS revenue, lines
FROM r WHERE rank <= 10
""".format(lines=_LINES_SQL)


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per sold line with its order and product attributes.

    Lines count once per id and need an order (one per order_id, with or without an
    order time) and a known product.
    """
    items, orders, products = _tables(spark, folder, "order_items", "shop_orders", "products")
    lines = sold_lines(
        items,
        orders,
        products,
        item_columns=("sale_price", "status", "created_at"),
        order_columns=("user_id", "status", "created_at"),
        product_columns=("category", "department", "brand", "cost", "retail_price"),
        require_order_time=False,
    )
    return lines.select(
        "id", "order_id", F.col("order_user_id").alias("user_id"), "product_id", "category", "department", "brand",
        "cost", "retail_price", "sale_price", F.col("status").alias("line_status"),
        F.col("created_at").alias("line_created_at"), F.col("order_status"), F.col("order_created_at"),
    )


SALES_STAR_SQL = """
SELECT l.id, l.order_id, o.user_id, l.product_id, p.category, p.department, p.brand, p.cost, p.retail_price,
       l.sale_price, l.status AS line_status, l.created_at AS line_created_at, o.status AS order_status,
       o.created_at AS order_created_at
FROM (SELECT DISTINCT * FROM order_items) l JOIN (SELECT DISTINCT * FROM shop_orders) o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.id
"""
