"""Star-schema modelling of the raw exports.

Dimensions get 1-based surrogate keys in natural-key order (distributed
ranking, no single-task window); the customer crosswalk merges ids that share
a (signup, channel, region) fingerprint; payments get the regional clock fix;
the fact keeps one row per distinct transaction line, orphans included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.columns import (CANONICAL_CATEGORIES, add_hours, clean_category,
                                        clean_status, dow_sunday0, line_net)
from martlake.operators.calendar import date_range
from martlake.operators.orders import distinct_lines, order_headers
from martlake.operators.ranking import rank_rows

FINGERPRINT = ("cust_signup_ts", "cust_channel", "cust_region")

# Hours to add to payment times per customer region (the PH export clock runs 8 hours early).
CLOCK_OFFSETS = {"PH": 8}


def money_round(c, digits: int = 2):
    """Round half away from zero on the binary value, as SQL engines do for doubles."""
    scale = float(10 ** digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def merchant_dimension(merchants: DataFrame) -> DataFrame:
    """Merchant master conformed to the legacy id used by every other export."""
    onboarded = F.trim(F.col("onboarded"))
    conformed = merchants.select(
        F.col("legacy_id").alias("merchant_id"),
        F.col("merchant_key").alias("source_key"),
        clean_category("category").alias("category"),
        "tier",
        F.try_to_date(F.substring(onboarded, 1, 10), "yyyy-MM-dd").alias("onboarded_at"))
    ranked = rank_rows(conformed, ["merchant_id", "source_key"], rank_col="merchant_sk")
    return ranked.select("merchant_sk", "merchant_id", "source_key", "category", "tier",
                         "onboarded_at")


def product_dimension(products: DataFrame) -> DataFrame:
    """One row per product id; a re-exported id keeps its smallest listed price."""
    distinct = products.groupBy("product_id").agg(F.min("merchant_id").alias("merchant_id"),
                                                  F.min("catalog_price").alias("catalog_price"))
    ranked = rank_rows(distinct, ["product_id"], rank_col="product_sk")
    return ranked.select("product_sk", "product_id", "merchant_id", "catalog_price")


def customer_identities(lines: DataFrame) -> DataFrame:
    """Distinct (id, fingerprint) combinations of customers known to the CRM."""
    return (lines.where(F.col("cust_signup_ts").isNotNull())
            .select("customer_id", *FINGERPRINT).distinct())


def _fingerprint_join(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the fingerprint with nulls equal to each other."""
    r = right.withColumnsRenamed({c: f"_fp_{c}" for c in FINGERPRINT})
    cond = [left[c].eqNullSafe(r[f"_fp_{c}"]) for c in FINGERPRINT]
    return left.join(r, on=cond[0] & cond[1] & cond[2], how=how).drop(
        *[f"_fp_{c}" for c in FINGERPRINT])


def customer_crosswalk(lines: DataFrame) -> DataFrame:
    """Every raw customer id with known attributes mapped to a canonical id.

    The canonical id is the smallest id sharing the fingerprint.  The group
    minimum is a partial aggregate joined back on the fingerprint, so a
    fingerprint shared by a huge number of ids is combined map-side and the
    join is left to AQE's skew splitting.
    """
    ids = customer_identities(lines)
    canon = ids.groupBy(*FINGERPRINT).agg(F.min("customer_id").alias("canonical_id"))
    joined = _fingerprint_join(ids, canon)
    return joined.select(F.col("customer_id").alias("raw_customer_id"), "canonical_id",
                         F.col("cust_signup_ts").alias("signup_ts"),
                         F.col("cust_channel").alias("channel"),
                         F.col("cust_region").alias("region"))


def customer_dimension(crosswalk: DataFrame) -> DataFrame:
    """One row per canonical customer and fingerprint, with the count of merged ids."""
    grouped = crosswalk.groupBy("canonical_id", "signup_ts", "channel", "region").agg(
        F.count(F.lit(1)).alias("merged_source_ids")).withColumnRenamed("canonical_id",
                                                                         "customer_id")
    ranked = rank_rows(grouped, [F.col("customer_id").asc(), F.col("signup_ts").asc(),
                                 F.col("channel").asc_nulls_first(),
                                 F.col("region").asc_nulls_first()], rank_col="customer_sk")
    return ranked.select("customer_sk", "customer_id", "signup_ts", "channel", "region",
                         "merged_source_ids")


def date_dimension(lines: DataFrame, ts: str = "order_ts_utc",
                   peak_month: int = 11) -> DataFrame:
    """Inclusive daily calendar over the dates of ``ts``."""
    days = date_range(lines, ts, "date_key")
    dow = dow_sunday0("date_key")
    return days.select(
        "date_key", F.year("date_key").alias("year"), F.month("date_key").alias("month"),
        F.date_format("date_key", "MMMM").alias("month_name"), dow.alias("dow"),
        dow.isin(0, 6).alias("is_weekend"),
        (F.month("date_key") == peak_month).alias("is_november"))


def clean_payments(payments: DataFrame, lines: DataFrame,
                   offsets: dict[str, int] | None = None) -> DataFrame:
    """Payments with the regional clock error repaired (a signed hour offset per region).

    The region comes from the customer on the payment's order; payments of
    unknown orders or regionless customers are unchanged.
    """
    offsets = CLOCK_OFFSETS if offsets is None else offsets
    regions = lines.groupBy("order_id").agg(F.max("cust_region").alias("_region"))
    joined = payments.join(regions, on="order_id", how="left")
    shift = F.lit(0)
    for region, hours in offsets.items():
        shift = F.when(F.col("_region") == region, F.lit(hours)).otherwise(shift)
    return joined.select("pmt_ref", "order_id", "method", "amount_reported",
                         add_hours("paid_at", shift).alias("paid_ts_utc"))


def fact_order_lines(lines: DataFrame, products: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Line-grain fact: one row per distinct txn_id, orphans flagged and kept."""
    base = distinct_lines(lines)
    xw = crosswalk.select(F.col("raw_customer_id").alias("_x_id"),
                          F.col("signup_ts").alias("_x_signup"),
                          F.col("channel").alias("_x_channel"),
                          F.col("region").alias("_x_region"), "canonical_id")
    cond = ((base["customer_id"] == xw["_x_id"]) & (base["cust_signup_ts"] == xw["_x_signup"])
            & base["cust_channel"].eqNullSafe(xw["_x_channel"])
            & base["cust_region"].eqNullSafe(xw["_x_region"]))
    with_customer = base.join(xw, on=cond, how="left")
    prods = (products.groupBy("product_id").agg(F.min("catalog_price").alias("catalog_price"))
             .withColumnRenamed("product_id", "_p_id").withColumn("_p_found", F.lit(True)))
    joined = with_customer.join(prods, with_customer["product_id"] == prods["_p_id"], "left")
    orphan_product = F.col("_p_found").isNull()
    return joined.select(
        "txn_id", "order_id", F.col("order_ts_utc").alias("order_ts"),
        F.col("order_ts_utc").cast("date").alias("date_key"),
        clean_status("status").alias("status"),
        F.col("canonical_id").alias("customer_id"), "merchant_id",
        F.when(~orphan_product, F.col("product_id")).alias("product_id"),
        "qty", "unit_price", "catalog_price",
        money_round(F.col("unit_price") - F.col("catalog_price")).alias("price_gap"),
        "discount", money_round(line_net()).alias("net_amount"),
        orphan_product.alias("is_orphan_product"),
        F.col("canonical_id").isNull().alias("is_orphan_customer"))


def lineage_counts(lines: DataFrame, fact: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Row and key counts from raw lines through the fact, in one row."""
    raw = lines.agg(F.count(F.lit(1)).alias("raw_rows"),
                    F.count_distinct("customer_id").alias("raw_customer_ids"),
                    F.count_distinct("category_raw").alias("raw_labels"),
                    F.count_distinct(clean_category("category_raw")).alias("clean_labels"))
    star = fact.agg(F.count(F.lit(1)).alias("fact_rows"),
                    F.count_if("is_orphan_product").alias("orphan_product_rows"),
                    F.count_if("is_orphan_customer").alias("orphan_customer_rows"))
    canon = crosswalk.agg(F.count_distinct("canonical_id").alias("canonical_customers"))
    out = raw.crossJoin(star).crossJoin(canon)
    return out.select(
        "raw_rows", "fact_rows", "orphan_product_rows", "orphan_customer_rows",
        (F.lit(100.0) * F.col("orphan_product_rows") / F.col("fact_rows")).alias("orphan_product_pct"),
        (F.lit(100.0) * F.col("orphan_customer_rows") / F.col("fact_rows")).alias("orphan_customer_pct"),
        "raw_customer_ids", "canonical_customers", "raw_labels", "clean_labels")


def revenue_lines(fact: DataFrame, merchant_dim: DataFrame) -> DataFrame:
    """Fact rows that carry revenue: known product, not cancelled, known merchant."""
    kept = fact.where(~F.col("is_orphan_product") & (F.col("status") != "cancelled"))
    dim = merchant_dim.select("merchant_id", "category", "tier")
    return kept.join(dim, on="merchant_id", how="inner")


def revenue_by_category(fact: DataFrame, merchant_dim: DataFrame) -> DataFrame:
    return (revenue_lines(fact, merchant_dim).groupBy("category")
            .agg(money_round(F.sum("net_amount")).alias("revenue")))


def top_merchants(fact: DataFrame, merchant_dim: DataFrame, k: int = 6) -> DataFrame:
    grouped = (revenue_lines(fact, merchant_dim).groupBy("merchant_id", "category", "tier")
               .agg(money_round(F.sum("net_amount")).alias("revenue")))
    top = grouped.orderBy(F.col("revenue").desc(), F.col("merchant_id").asc()).limit(k)
    return _number_small(top, [F.col("revenue").desc(), F.col("merchant_id").asc()]).select(
        "rank", "merchant_id", "category", "tier", "revenue")


def _number_small(df: DataFrame, order) -> DataFrame:
    """Row numbers over an already limited (top-k) result of at most k rows."""
    from pyspark.sql import Window
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def reconcile_payments(fact: DataFrame, payments: DataFrame, k: int = 8) -> DataFrame:
    """Reported payments against modelled order values per merchant; top k gaps.

    Both sides are reduced to order grain before the join, which also
    prevents a fan-out when an order has several payments and lines.
    """
    modelled = fact.groupBy("order_id").agg(
        F.sum("net_amount").alias("modelled"),
        F.min_by("merchant_id", F.struct("order_ts", "txn_id")).alias("merchant_id"))
    reported = (payments.dropDuplicates(["pmt_ref"]).groupBy("order_id")
                .agg(F.sum("amount_reported").alias("reported")))
    per_merchant = (modelled.join(reported, on="order_id", how="inner")
                    .groupBy("merchant_id")
                    .agg(money_round(F.sum("reported")).alias("reported"),
                         money_round(F.sum("modelled")).alias("modelled")))
    with_gap = per_merchant.withColumn("gap", money_round(F.abs(F.col("reported")
                                                               - F.col("modelled"))))
    order = [F.col("gap").desc(), F.col("merchant_id").asc()]
    top = with_gap.orderBy(*order).limit(k)
    return _number_small(top, order).select(F.col("rank").cast("int"), "merchant_id",
                                            "reported", "modelled", "gap")


def raw_vs_modeled(lines: DataFrame, merchants: DataFrame, payments: DataFrame,
                   fact: DataFrame, crosswalk: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Naive answers from the raw exports beside the modelled ones."""
    labels = lines.agg(F.count_distinct("category_raw").cast("double").alias("naive"),
                       F.count_distinct(clean_category("category_raw")).cast("double")
                       .alias("modelled")).withColumn("measure", F.lit("label_count"))
    customers = (lines.agg(F.count_distinct("customer_id").cast("double").alias("naive"))
                 .crossJoin(crosswalk.agg(F.count_distinct("canonical_id").cast("double")
                                          .alias("modelled")))
                 .withColumn("measure", F.lit("customer_count")))
    keys = merchants.select("merchant_key", "legacy_id")
    by_merchant = lines.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("_n"))
    wrong = (by_merchant.join(keys, by_merchant["merchant_id"] == keys["merchant_key"], "left")
             .agg(F.sum(F.when(F.col("merchant_key").isNotNull(), F.col("_n")).otherwise(0))
                  .cast("double").alias("naive")))
    right = (by_merchant.join(keys, by_merchant["merchant_id"] == keys["legacy_id"], "left")
             .agg(F.sum(F.when(F.col("legacy_id").isNotNull(), F.col("_n")).otherwise(0))
                  .cast("double").alias("modelled")))
    wrong_keys = wrong.crossJoin(right).withColumn("measure", F.lit("wrong_key_rows"))
    headers = order_headers(lines).select("order_id", "order_ts")
    face = (payments.join(headers, "order_id", "inner")
            .agg(F.count_if(F.col("paid_at") < F.col("order_ts")).cast("double").alias("naive")))
    fixed = (cleaned.join(headers, "order_id", "inner")
             .agg(F.count_if(F.col("paid_ts_utc") < F.col("order_ts")).cast("double")
                  .alias("modelled")))
    latency = face.crossJoin(fixed).withColumn("measure", F.lit("negative_latency_payments"))
    revenue = (lines.agg(F.sum(line_net()).alias("naive"))
               .crossJoin(fact.where(F.col("status") != "cancelled")
                          .agg(F.sum(line_net()).alias("modelled")))
               .withColumn("measure", F.lit("revenue_non_cancelled")))
    parts = [labels, customers, wrong_keys, latency, revenue]
    out = parts[0].select("measure", "naive", "modelled")
    for p in parts[1:]:
        out = out.unionByName(p.select("measure", "naive", "modelled"))
    return out


def canonical_category_check(merchant_dim: DataFrame) -> DataFrame:
    return merchant_dim.where(~F.coalesce(F.col("category").isin(*CANONICAL_CATEGORIES),
                                          F.lit(False)))
