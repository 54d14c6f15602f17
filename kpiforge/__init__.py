"""kpiforge: monthly KPI, cohort and click-stream reports for an online shop, built on Spark.

Every report is a lazy Spark DataFrame composed from the shop's raw tables
(products, shop_orders, order_items, shoppers, site_events, distribution_centers).
The sub-packages split the work by concern:

* ``sources``   - reading the raw tables with their declared schemas, writing results
* ``functions`` - column expressions: date keys, exact rounding, percentage labels
* ``operators`` - reusable DataFrame transformations: cleaning, joins, period KPIs, cohorts
* ``plans``     - end-to-end reports that read a table folder and return a DataFrame
* ``streaming`` - Structured Streaming jobs over the order line and click streams
"""

__version__ = "0.1.0"
