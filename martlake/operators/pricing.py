"""Price periods per product, and how prices and volumes change a category's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import clean_category, clean_status, line_net, quarter_start
from martlake.operators.orders import distinct_lines
from martlake.session import checkpoint_root


def _nearest(moments: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """Add the value of the product's nearest earlier (or later) moment that has one.

    Moments are compared within a day first.  Only one value per product and day
    goes into the search over other days, so a product with very many lines is
    spread over as many tasks as it has days.
    """
    moments = moments.checkpoint()
    edge = F.min_by if later else F.max_by

    def order(c: str):
        return F.col(c).desc() if later else F.col(c).asc()

    def before(window):
        return window.rowsBetween(Window.unboundedPreceding, -1)

    days = moments.where(F.col(value).isNotNull()).groupBy("product_id", "day").agg(edge(value, "moment").alias("_edge"))
    all_days = moments.select("product_id", "day").distinct().join(days, ["product_id", "day"], "left")
    other_days = all_days.select("product_id", "day", F.last("_edge", ignorenulls=True).over(
        before(Window.partitionBy("product_id").orderBy(order("day")))).alias("_other"))
    same_day = F.last(value, ignorenulls=True).over(
        before(Window.partitionBy("product_id", "day").orderBy(order("moment"))))
    return moments.withColumn("_same", same_day).join(other_days, ["product_id", "day"]).withColumn(
        name, F.coalesce("_same", "_other")).drop("_same", "_other")


def price_history(lines: DataFrame) -> DataFrame:
    """Periods in which a product sold at one price, so that a line can be held against the price of its day.

    Of several lines at the same moment, the one with the largest txn_id sets the
    price.  Lines without a price above 0 don't count.  A period ends where the
    next one begins; the last is open.
    """
    checkpoint_root(lines.sparkSession)
    moments = (distinct_lines(lines).where("unit_price > 0")
               .groupBy("product_id", F.col("order_ts_utc").alias("moment"))
               .agg(F.max_by("unit_price", "txn_id").alias("unit_price"), F.count(F.lit(1)).alias("lines"))
               .withColumn("day", F.col("moment").cast("date")))
    changed = ~F.col("unit_price").eqNullSafe(F.col("_price_before"))
    marked = _nearest(moments, "unit_price", "_price_before").withColumn("_begins", F.when(changed, F.col("moment")))
    periods = (_nearest(marked, "_begins", "_begun")
               .groupBy("product_id", F.coalesce("_begins", "_begun").alias("moment"))
               .agg(F.min_by("unit_price", "moment").alias("unit_price"), F.sum("lines").alias("lines"))
               .withColumn("day", F.col("moment").cast("date")))
    return _nearest(periods, "moment", "valid_to", later=True).select(
        "product_id", F.col("moment").alias("valid_from"), "valid_to", "unit_price", "lines")


def revenue_bridge(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Change of each category's delivered revenue from quarter to quarter, split by cause.

    Products sold in both quarters change revenue by their price (at the new
    volume) and by their volume (at the old price); the rest is gained or lost
    with the products themselves.  The four parts add up to the whole change.
    Expects lines without the copies of retried orders.
    """
    checkpoint_root(lines.sparkSession)
    categories = merchants.groupBy(F.col("legacy_id").alias("merchant_id")).agg(
        F.min_by(clean_category("category"), "merchant_key").alias("category"))
    sold = (lines.where((clean_status("status") == "delivered") & (F.col("qty") >= 1))
            .groupBy("merchant_id", "product_id", quarter_start("order_ts_utc").alias("quarter"))
            .agg(F.sum(line_net()).alias("sales"), F.sum("qty").alias("units"))
            .join(categories, "merchant_id", "left").groupBy("category", "product_id", "quarter")
            .agg(F.sum("sales").alias("sales"), F.sum("units").alias("units")).checkpoint())
    following = sold.crossJoin(sold.agg(F.max("quarter").alias("_last"))).select(
        "category", "product_id", F.add_months("quarter", 3).alias("quarter"), F.col("sales").alias("old_sales"),
        F.col("units").alias("old_units"), "_last").where("quarter <= _last").drop("_last")
    products = sold.unionByName(following, allowMissingColumns=True).groupBy("category", "product_id", "quarter").agg(
        *[F.sum(c).alias(c) for c in ("sales", "units", "old_sales", "old_units")])
    price, old_price = F.col("sales") / F.col("units"), F.col("old_sales") / F.col("old_units")
    parts = {"sales": F.col("sales"), "previous_sales": F.col("old_sales"),
             "price_effect": (price - old_price) * F.col("units"),
             "volume_effect": (F.col("units") - F.col("old_units")) * old_price,
             "gained": F.when(F.col("old_units").isNull(), F.col("sales")),
             "lost": F.when(F.col("units").isNull(), -F.col("old_sales"))}
    return products.groupBy("quarter", "category").agg(
        *[F.coalesce(F.sum(part), F.lit(0.0)).alias(name) for name, part in parts.items()])
