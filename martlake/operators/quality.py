"""Data-quality gate: checks, scores, remediation and the row ledger.

Each table is annotated once with per-row failure flags (joins to the
lookup tables happen there); check rows, kept rows and ledger entries are
all derived from those flags.  A check row is
``check_name, dimension, table_name, severity, rows_checked, rows_failed,
error_rate, passed`` where ``error_rate = failed / checked`` (0 when nothing
was checked) and a check passes only with zero failures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import (CANONICAL_CATEGORIES, add_hours, clean_category,
                                        hours_between, line_net, strict_category)
from martlake.operators.orders import distinct_lines
from martlake.session import written

# Thresholds of the gate.
FRESHNESS_SLA_HOURS = 24
HEAPING_UNIT = 100
HEAPING_MIN_PAYMENTS = 30
HEAPING_FLAG_SHARE = 0.5
CLOCK_COHORT_SHARE = 0.9
CLOCK_OFFSET_HOURS = 8

DIMENSIONS = ("validity", "completeness", "consistency", "timeliness", "uniqueness", "accuracy")
FINGERPRINT = ("cust_signup_ts", "cust_channel", "cust_region")

CHECK_COLUMNS = ["check_name", "dimension", "table_name", "severity", "rows_checked",
                 "rows_failed", "error_rate", "passed"]


def check_row(stats: DataFrame, name: str, dimension: str, table: str, severity: str,
              checked: str, failed: str, extra: dict | None = None) -> DataFrame:
    """Turn a one-row aggregate into a standard check row."""
    c, f = F.col(checked).cast("long"), F.coalesce(F.col(failed).cast("long"), F.lit(0))
    cols = [F.lit(name).alias("check_name"), F.lit(dimension).alias("dimension"),
            F.lit(table).alias("table_name"), F.lit(severity).alias("severity"),
            c.alias("rows_checked"), f.alias("rows_failed"),
            F.when(c > 0, f / c).otherwise(F.lit(0.0)).alias("error_rate"),
            (f == 0).alias("passed")]
    cols += [v.alias(k) for k, v in (extra or {}).items()]
    return stats.select(*cols)


# ------------------------------------------------------------- annotation

def structure_failure() -> F.Column:
    """Null ids, qty < 1, unit_price <= 0, discount outside [0, 0.9], null measures."""
    bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in (
        "txn_id", "order_id", "customer_id", "merchant_id", "product_id", "qty", "unit_price",
        "discount")])
    out_of_range = ((F.col("qty") < 1) | (F.col("unit_price") <= 0) | (F.col("discount") < 0)
                    | (F.col("discount") > 0.9))
    return bad | F.coalesce(out_of_range, F.lit(True))


def completeness_failure() -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in FINGERPRINT])


def category_failure(allowed=CANONICAL_CATEGORIES) -> F.Column:
    """Null or not exactly one of the allowed labels (case and spaces matter)."""
    return ~F.coalesce(F.col("category_raw").isin(*allowed), F.lit(False))


def annotate_lines(lines: DataFrame, products: DataFrame, merchants: DataFrame) -> DataFrame:
    """Raw lines with one boolean column per line-level check."""
    catalog = products.select("product_id").distinct().withColumn("_in_catalog", F.lit(True))
    keys = (merchants.select(F.col("merchant_key").alias("_mkey")).distinct()
            .withColumn("_key_ok", F.lit(True)))
    joined = (lines.join(catalog, on="product_id", how="left")
              .join(keys, F.col("merchant_id") == F.col("_mkey"), how="left"))
    return joined.withColumns({
        "fail_structure": structure_failure(),
        "fail_completeness": completeness_failure(),
        "fail_category": category_failure(),
        "fail_product_fk": F.col("_in_catalog").isNull(),
        "fail_key": F.col("_key_ok").isNull(),
    }).drop("_in_catalog", "_mkey", "_key_ok")


def order_headers(lines: DataFrame) -> DataFrame:
    """Per order: earliest time, the customer's region and channel, the merchant."""
    return lines.groupBy("order_id").agg(
        F.min("order_ts_utc").alias("order_ts"), F.max("cust_region").alias("region"),
        F.max("cust_channel").alias("channel"),
        F.min_by("merchant_id", F.struct("order_ts_utc", "txn_id")).alias("merchant_id"))


def annotate_payments(payments: DataFrame, lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Payments with their order's time, region and merchant, and check flags.

    ``headers`` are the lines' order headers, if they are at hand already.
    """
    headers = (headers or order_headers(lines)).withColumn("_known", F.lit(True))
    joined = payments.join(headers, on="order_id", how="left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return joined.withColumns({
        "known_order": known,
        "fail_order_fk": ~known,
        "fail_event_order": known & F.coalesce(F.col("paid_at") < F.col("order_ts"), F.lit(False)),
        "is_round": (F.col("amount_reported") % HEAPING_UNIT) == 0,
    }).drop("_known")


# --------------------------------------------------------------- checks

def check_structure(lines: DataFrame) -> DataFrame:
    stats = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if(structure_failure()).alias("f"))
    return check_row(stats, "structure", "validity", "raw_transactions", "BLOCKER", "n", "f")


def check_completeness(lines: DataFrame) -> DataFrame:
    fail = completeness_failure()
    stats = lines.agg(F.count(F.lit(1)).alias("n"), F.count_if(fail).alias("f"),
                      F.count_distinct(F.when(fail, F.col("customer_id"))).alias("k"))
    return check_row(stats, "completeness", "completeness", "raw_transactions", "BLOCKER",
                     "n", "f", {"keys_affected": F.col("k").cast("long")})


def check_accepted_values(lines: DataFrame, allowed=CANONICAL_CATEGORIES) -> DataFrame:
    """One row per failing label, with the overall counts on every row."""
    flagged = lines.select("category_raw", category_failure(allowed).alias("_f"))
    totals = flagged.agg(F.count(F.lit(1)).alias("rows_checked"),
                         F.count_if("_f").alias("rows_failed"))
    labels = (flagged.where("_f").groupBy("category_raw")
              .agg(F.count(F.lit(1)).alias("label_rows")))
    return labels.crossJoin(totals).select(
        F.lit("accepted_values").alias("check_name"), F.lit("BLOCKER").alias("severity"),
        "rows_checked", "rows_failed", F.col("category_raw").alias("label"), "label_rows")


def check_foreign_keys(lines: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    catalog = products.select("product_id").distinct()
    line_stats = (lines.join(catalog.withColumn("_hit", F.lit(True)), "product_id", "left")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_hit").isNull()).alias("f")))
    order_ids = lines.select("order_id").distinct().withColumn("_hit", F.lit(True))
    pay_stats = (payments.join(order_ids, "order_id", "left")
                 .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_hit").isNull()).alias("f")))
    a = check_row(line_stats, "product_fk", "consistency", "raw_transactions", "BLOCKER", "n", "f")
    b = check_row(pay_stats, "order_fk", "consistency", "payment_export", "BLOCKER", "n", "f")
    return a.unionByName(b)


def check_key_conformity(lines: DataFrame, merchants: DataFrame) -> DataFrame:
    keys = merchants.select(F.col("merchant_key").alias("merchant_id")).distinct()
    stats = (lines.select("merchant_id")
             .join(keys.withColumn("_hit", F.lit(True)), "merchant_id", "left")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("_hit").isNull()).alias("f")))
    return check_row(stats, "key_conformity", "consistency", "merchant_extract", "BLOCKER",
                     "n", "f")


def check_event_order(annotated_payments: DataFrame) -> DataFrame:
    """Failing payments per region (null region its own row) plus an ALL row."""
    p = annotated_payments
    total = p.agg(F.count(F.lit(1)).alias("rows_checked"),
                  F.count_if("fail_event_order").alias("rows_failed"))
    per_region = (p.where("fail_event_order").groupBy("region")
                  .agg(F.count(F.lit(1)).alias("rows_failed")))
    rows = per_region.crossJoin(total.select("rows_checked")).unionByName(
        total.withColumn("region", F.lit("ALL")))
    return rows.select(F.lit("event_order").alias("check_name"), "region",
                       F.lit("BLOCKER").alias("severity"), "rows_checked", "rows_failed")


def event_order_check_row(annotated_payments: DataFrame) -> DataFrame:
    stats = annotated_payments.agg(F.count(F.lit(1)).alias("n"),
                                   F.count_if("fail_event_order").alias("f"))
    return check_row(stats, "event_order", "consistency", "payment_export", "BLOCKER", "n", "f")


def feed_freshness(feeds: dict[str, tuple[DataFrame, str]],
                   sla_hours: float = FRESHNESS_SLA_HOURS) -> DataFrame:
    """One row per feed: newest event, lag behind the newest of all feeds, stale flag."""
    parts = [df.agg(F.max(ts).alias("newest")).withColumn("feed", F.lit(name))
             for name, (df, ts) in feeds.items()]
    maxes = reduce(DataFrame.unionByName, parts)
    overall = maxes.agg(F.max("newest").alias("_line"))
    out = maxes.crossJoin(overall)
    lag = hours_between("newest", "_line")
    return out.select("feed", "newest", lag.alias("lag_hours"),
                      (lag > F.lit(float(sla_hours))).alias("stale"),
                      F.lit("BLOCKER").alias("severity"))


def freshness_check_row(freshness: DataFrame) -> DataFrame:
    stats = freshness.agg(F.count(F.lit(1)).alias("n"), F.count_if("stale").alias("f"))
    return check_row(stats, "freshness", "timeliness", "feeds", "BLOCKER", "n", "f")


def identity_groups(lines: DataFrame, nulls_group: bool = True) -> DataFrame:
    """Distinct (customer_id, fingerprint) with the number of distinct ids sharing it.

    With ``nulls_group`` null channel or region values are equal to each
    other; otherwise a fingerprint with any null part forms no group.
    """
    ids = (lines.where(F.col("cust_signup_ts").isNotNull())
           .select("customer_id", *FINGERPRINT).distinct())
    if not nulls_group:
        ids = ids.where(F.col("cust_channel").isNotNull() & F.col("cust_region").isNotNull())
    sizes = ids.groupBy(*FINGERPRINT).agg(F.count(F.lit(1)).alias("group_ids"),
                                          F.min("customer_id").alias("survivor"))
    r = sizes.withColumnsRenamed({c: f"_g_{c}" for c in FINGERPRINT})
    cond = reduce(lambda a, b: a & b, [ids[c].eqNullSafe(r[f"_g_{c}"]) for c in FINGERPRINT])
    return ids.join(r, cond, "inner").drop(*[f"_g_{c}" for c in FINGERPRINT])


def check_duplicate_identity(lines: DataFrame) -> DataFrame:
    groups = identity_groups(lines)
    stats = groups.agg(F.count_distinct("customer_id").alias("n"),
                       F.count_distinct(F.when(F.col("group_ids") >= 2, F.col("customer_id")))
                       .alias("f"))
    return check_row(stats, "duplicate_identity", "uniqueness", "raw_transactions", "WARN",
                     "n", "f")


def heaping_scan(annotated_payments: DataFrame, min_n: int = HEAPING_MIN_PAYMENTS,
                 share: float = HEAPING_FLAG_SHARE) -> DataFrame:
    """Round-amount share per merchant, the flag, the peer rate and the evidence score.

    Returns every merchant with a known order (``n`` may be below ``min_n``);
    the peer rate is the round share over all payments of unflagged merchants.
    The evidence score is ``n * round_share * log10(peer_rate)`` -- a
    log-likelihood style score, not a p-value.
    """
    known = annotated_payments.where(F.col("known_order") & F.col("merchant_id").isNotNull()
                                     & F.col("amount_reported").isNotNull())
    per = known.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n"),
                                           F.count_if("is_round").alias("_round"))
    per = per.withColumns({
        "round_share": F.col("_round") / F.col("n"),
        "flagged": (F.col("n") >= min_n) & ((F.col("_round") / F.col("n")) >= share)})
    peers = per.where(~F.col("flagged")).agg(
        F.try_divide(F.sum("_round").cast("double"), F.sum("n")).alias("peer_rate"))
    out = per.crossJoin(peers)
    evidence = F.when(F.col("peer_rate") > 0,
                      F.col("n") * F.col("round_share") * F.log10("peer_rate"))
    return out.select("merchant_id", "n", "round_share", "flagged",
                      F.coalesce(F.col("peer_rate"), F.lit(0.0)).alias("peer_rate"),
                      evidence.alias("evidence"))


def heaping_check_row(heaping: DataFrame) -> DataFrame:
    stats = heaping.agg(F.sum("n").alias("n"),
                        F.sum(F.when(F.col("flagged"), F.col("n")).otherwise(0)).alias("f"))
    return check_row(stats, "heaping", "accuracy", "payment_export", "WARN", "n", "f")


def gate_checks(lines: DataFrame, products: DataFrame, merchants: DataFrame,
                payments: DataFrame, returns: DataFrame) -> DataFrame:
    """All ten checks in their fixed order, as check rows.

    The five line-level checks come from one fused aggregate over the
    annotated lines; the payment checks from one pass over the annotated
    payments.
    """
    al = annotate_lines(lines, products, merchants)
    ls = al.agg(F.count(F.lit(1)).alias("n"),
                *[F.count_if(c).alias(c) for c in ("fail_structure", "fail_completeness",
                                                   "fail_category", "fail_product_fk",
                                                   "fail_key")])
    ap = annotate_payments(payments, lines)
    ps = ap.agg(F.count(F.lit(1)).alias("n"), F.count_if("fail_order_fk").alias("fail_order_fk"),
                F.count_if("fail_event_order").alias("fail_event_order"))
    fresh = feed_freshness({"transactions": (lines, "order_ts_utc"),
                            "payments": (payments, "paid_at"),
                            "returns": (returns, "return_ts")})
    rows = [
        check_row(ls, "structure", "validity", "raw_transactions", "BLOCKER", "n", "fail_structure"),
        check_row(ls, "completeness", "completeness", "raw_transactions", "BLOCKER", "n",
                  "fail_completeness"),
        check_row(ls, "accepted_values", "validity", "raw_transactions", "BLOCKER", "n",
                  "fail_category"),
        check_row(ls, "product_fk", "consistency", "raw_transactions", "BLOCKER", "n",
                  "fail_product_fk"),
        check_row(ps, "order_fk", "consistency", "payment_export", "BLOCKER", "n", "fail_order_fk"),
        check_row(ls, "key_conformity", "consistency", "merchant_extract", "BLOCKER", "n",
                  "fail_key"),
        check_row(ps, "event_order", "consistency", "payment_export", "BLOCKER", "n",
                  "fail_event_order"),
        freshness_check_row(fresh),
        check_duplicate_identity(lines),
        heaping_check_row(heaping_scan(ap)),
    ]
    return reduce(DataFrame.unionByName,
                  [r.withColumn("check_order", F.lit(i + 1)) for i, r in enumerate(rows)])


LINE_CHECKS = {"structure": "fail_structure", "completeness": "fail_completeness",
               "accepted_values": "fail_category", "product_fk": "fail_product_fk",
               "key_conformity": "fail_key"}
PAYMENT_CHECKS = {"order_fk": "fail_order_fk", "event_order": "fail_event_order", "heaping": "fail_heaping"}


def _failures(annotated: DataFrame, checks: dict[str, str], key: str) -> DataFrame:
    """One row per failing row and check: check_name, row_id and the columns of the row as ``row``."""
    columns = [c for c in annotated.columns if not c.startswith("fail_")]
    failed = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in checks.items()]))
    return annotated.select(F.explode(failed).alias("check_name"), F.col(key).cast("string").alias("row_id"),
                            F.struct(*columns).alias("row"))


def _failing(lines: DataFrame, products: DataFrame, merchants: DataFrame, payments: DataFrame,
             returns: DataFrame) -> list[DataFrame]:
    """Failures of the ten checks: of lines, payments, customer ids and feeds."""
    paid = annotate_payments(payments, lines)
    heaping = heaping_scan(paid).where("flagged").select("merchant_id", F.lit(True).alias("_flagged"))
    paid = (paid.join(heaping, "merchant_id", "left")
            .withColumn("fail_heaping", F.col("known_order") & F.col("_flagged")
                        & F.col("amount_reported").isNotNull()).drop("_flagged"))
    shared = identity_groups(lines).where("group_ids >= 2").withColumn("fail_identity", F.lit(True))
    feeds = feed_freshness({"transactions": (lines, "order_ts_utc"), "payments": (payments, "paid_at"),
                            "returns": (returns, "return_ts")}).withColumn("fail_stale", F.col("stale"))
    return [_failures(annotate_lines(lines, products, merchants), LINE_CHECKS, "txn_id"),
            _failures(paid, PAYMENT_CHECKS, "pmt_ref"),
            _failures(shared, {"duplicate_identity": "fail_identity"}, "customer_id"),
            _failures(feeds, {"freshness": "fail_stale"}, "feed")]


def failing_rows(lines: DataFrame, products: DataFrame, merchants: DataFrame, payments: DataFrame,
                 returns: DataFrame) -> DataFrame:
    """Every row that fails a check, once per check, with the number of its copies in the table.

    Lines are named by txn_id, payments by pmt_ref, shared identities by
    customer_id and stale feeds by their name.
    """
    in_tables, once = _failing(lines, products, merchants, payments, returns), ["check_name", "row_id"]
    counted = [f.groupBy(*once).agg(F.count(F.lit(1)).alias("copies")) for f in in_tables[:2]]
    named = [f.select(*once).distinct().withColumn("copies", F.lit(1).cast("long")) for f in in_tables[2:]]
    return reduce(DataFrame.unionByName, counted + named)


def check_samples(lines: DataFrame, products: DataFrame, merchants: DataFrame, payments: DataFrame,
                  returns: DataFrame, k: int = 5) -> DataFrame:
    """Up to k failing rows of each of the ten checks, as JSON text, smallest key first.

    Each table is passed once for all of its checks.  Spark keeps the first k
    rows of a check in every partition before it shuffles them.
    """
    first = Window.partitionBy("check_name").orderBy("row_id")
    tops = [f.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= k)
            .select("check_name", "_n", F.to_json("row").alias("_s"))
            for f in _failing(lines, products, merchants, payments, returns)]
    return reduce(DataFrame.unionByName, tops).groupBy("check_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_n", "_s"))), lambda x: x["_s"]).alias("sample"))


def quality_score(checks: DataFrame) -> DataFrame:
    """Dimension score = round(100 * (1 - worst error rate), 2), 100 without checks.

    Overall = mean of the six; verdict BLOCKED on a failed blocker, SHIP WITH
    HOLDS on a failed warning, else SHIP.  One row.
    """
    dims = checks.sparkSession.createDataFrame([(d,) for d in DIMENSIONS], "dimension STRING")
    worst = checks.groupBy("dimension").agg(F.max("error_rate").alias("worst"))
    per_dim = dims.join(worst, "dimension", "left").select(
        "dimension", F.round(F.lit(100.0) * (F.lit(1.0) - F.coalesce("worst", F.lit(0.0))), 2)
        .alias("score"))
    wide = per_dim.groupBy().pivot("dimension", list(DIMENSIONS)).agg(F.first("score"))
    verdict = checks.agg(
        F.when(F.bool_or((F.col("severity") == "BLOCKER") & ~F.col("passed")), F.lit("BLOCKED"))
        .when(F.bool_or((F.col("severity") == "WARN") & ~F.col("passed")),
              F.lit("SHIP WITH HOLDS")).otherwise(F.lit("SHIP")).alias("verdict"))
    overall = sum(F.col(d) for d in DIMENSIONS) / F.lit(float(len(DIMENSIONS)))
    return wide.crossJoin(verdict).select(*[F.col(d).cast("double") for d in DIMENSIONS],
                                          overall.alias("overall"), "verdict")


# ----------------------------------------------------------- remediation

def quarantine_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with the first matching reason: missing customer, then orphan product."""
    catalog = products.select("product_id").distinct().withColumn("_in_catalog", F.lit(True))
    dl = distinct_lines(lines).join(catalog, "product_id", "left")
    reason = (F.when(F.col("cust_signup_ts").isNull(), F.lit("missing_customer"))
              .when(F.col("_in_catalog").isNull(), F.lit("orphan_product")))
    return dl.withColumn("reason", reason).withColumn(
        "quarantined", F.col("reason").isNotNull()).drop("_in_catalog")


def cascade_quarantine(payments: DataFrame, quarantined_lines: DataFrame) -> DataFrame:
    """Distinct payments; quarantined when the order has lines but none survived."""
    per_order = quarantined_lines.groupBy("order_id").agg(
        F.count_if(~F.col("quarantined")).alias("_kept"))
    pays = payments.dropDuplicates(["pmt_ref"])
    joined = pays.join(per_order, "order_id", "left")
    return joined.withColumn("quarantined",
                             F.coalesce(F.col("_kept") == 0, F.lit(False))).drop("_kept")


def correct_clock_cohorts(payments: DataFrame, lines: DataFrame,
                          share: float = CLOCK_COHORT_SHARE,
                          hours: int = CLOCK_OFFSET_HOURS,
                          headers: DataFrame | None = None) -> DataFrame:
    """Shift every payment of a region whose payments mostly precede their orders.

    Only payments with a known order are kept.  The cohort share is computed
    per region (a per-region aggregate, broadcast back since it has one row
    per region); any payment still earlier than its order after the shift is
    quarantined.
    """
    headers = (headers or order_headers(lines)).select("order_id", "order_ts", "region")
    pays = payments.dropDuplicates(["pmt_ref"]).join(headers, "order_id", "inner")
    neg = F.col("paid_at") < F.col("order_ts")
    cohorts = (pays.where(F.col("region").isNotNull()).groupBy("region")
               .agg(F.avg(neg.cast("double")).alias("_neg_share"))
               .where(F.col("_neg_share") >= share).select("region")
               .withColumn("shifted", F.lit(True)))
    out = pays.join(cohorts, "region", "left").withColumn(
        "shifted", F.coalesce("shifted", F.lit(False)))
    fixed = F.when(F.col("shifted"), add_hours("paid_at", hours)).otherwise(F.col("paid_at"))
    out = out.withColumn("paid_fixed", fixed)
    return out.withColumn("quarantined", F.col("paid_fixed") < F.col("order_ts"))


def merge_identities(lines: DataFrame) -> DataFrame:
    """One row per losing id: old_id, new_id (smallest id of its fingerprint), lines rewritten.

    A fingerprint with any null part forms no group.  An id seen with several
    fingerprints takes the smallest survivor among them.
    """
    groups = identity_groups(lines, nulls_group=False).where(F.col("group_ids") >= 2)
    losers = (groups.where(F.col("customer_id") != F.col("survivor"))
              .groupBy("customer_id").agg(F.min("survivor").alias("new_id")))
    counts = (distinct_lines(lines).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("lines_rewritten")))
    return (losers.join(counts, "customer_id", "left")
            .select(F.col("customer_id").alias("old_id"), "new_id",
                    F.coalesce("lines_rewritten", F.lit(0)).alias("lines_rewritten")))


def flagged_merchants(lines: DataFrame, payments: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    return (heaping_scan(annotate_payments(payments, lines, headers)).where("flagged")
            .select("merchant_id"))


def finance_hold(payments: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Surviving payments of heaping merchants, flagged for review; amounts unchanged."""
    headers = order_headers(lines)
    flagged = flagged_merchants(lines, payments, headers)
    pays = payments.dropDuplicates(["pmt_ref"]).join(headers.select("order_id", "merchant_id"), "order_id", "inner")
    held = pays.join(flagged, "merchant_id", "left_semi")
    cascade = cascade_quarantine(payments, quarantine_lines(lines, products)).where(
        "quarantined").select("pmt_ref")
    clock = correct_clock_cohorts(payments, lines, headers=headers).where("quarantined").select("pmt_ref")
    dropped = cascade.unionByName(clock)
    return (held.join(dropped, "pmt_ref", "left_anti")
            .select("pmt_ref", "merchant_id", "amount_reported", F.lit(True).alias("on_hold")))


def remediate(lines: DataFrame, products: DataFrame, merchants: DataFrame,
              payments: DataFrame, on_unmapped: str = "fail") -> dict[str, DataFrame]:
    """Apply the fixes in order; return fixed tables and the append-only ledger.

    Order: quarantine lines; map category labels through the dictionary;
    conform merchant keys to the legacy id; cascade payments of fully
    quarantined orders; shift clock cohorts and quarantine residual
    negatives; merge duplicate identities; put surviving payments of heaping
    merchants on finance hold.

    ``on_unmapped="fail"`` stops the job (when the fixed lines are computed)
    on a label the dictionary cannot map -- the gate never guesses a
    category.  ``"quarantine"`` instead quarantines such lines with reason
    ``unmapped_category`` so they are accounted for in the ledger.
    """
    ql = quarantine_lines(lines, products)
    if on_unmapped == "quarantine":
        unmapped = ~F.coalesce(clean_category("category_raw").isin(*CANONICAL_CATEGORIES),
                               F.lit(False))
        ql = ql.withColumn("reason", F.coalesce(
            F.col("reason"), F.when(unmapped, F.lit("unmapped_category"))))
        ql = ql.withColumn("quarantined", F.col("reason").isNotNull())
    elif on_unmapped != "fail":
        raise ValueError("on_unmapped must be 'fail' or 'quarantine'")
    # The annotated lines, the order headers, the payment cascade, the clock correction
    # and the merged ids each feed both the fixed tables and the ledger; writing
    # them once keeps every output from recomputing the chain from the raw exports.
    ql = written(ql, "repair_lines")
    headers = written(order_headers(lines), "repair_headers")
    kept = ql.where(~F.col("quarantined"))
    kept = kept.withColumn("category_raw", strict_category("category_raw"))
    conformed = merchants.select(F.col("legacy_id").alias("merchant_key"), "legacy_id",
                                 "category", "tier", "onboarded",
                                 F.col("merchant_key").alias("source_key"))
    cascade = written(cascade_quarantine(payments, ql), "repair_payments")
    surviving = cascade.where(~F.col("quarantined")).drop("quarantined")
    clock = written(correct_clock_cohorts(surviving, lines, headers=headers), "repair_clocks")
    unknown = surviving.join(headers.select("order_id"), "order_id", "left_anti")
    merges = written(merge_identities(lines), "repair_ids")
    remap = merges.select(F.col("old_id").alias("customer_id"), "new_id")
    kept = (kept.join(remap, "customer_id", "left")
            .withColumn("customer_id", F.coalesce("new_id", "customer_id")).drop("new_id"))
    fixed_known = clock.where(~F.col("quarantined")).select(
        "pmt_ref", "order_id", "method", "amount_reported", F.col("paid_fixed").alias("paid_at"))
    fixed_payments = fixed_known.unionByName(unknown.select(
        "pmt_ref", "order_id", "method", "amount_reported", "paid_at"))
    flagged = flagged_merchants(lines, payments, headers)
    held = (fixed_payments.join(headers.select("order_id", "merchant_id"), "order_id", "inner")
            .join(flagged, "merchant_id", "left_semi").select("pmt_ref", "merchant_id"))

    ledger_parts = [
        ql.where("quarantined").select(
            F.lit("lines").alias("table_name"), F.col("txn_id").cast("string").alias("row_id"),
            F.lit("quarantined").alias("action"), F.col("reason")),
        cascade.where("quarantined").select(
            F.lit("payments").alias("table_name"), F.col("pmt_ref").alias("row_id"),
            F.lit("quarantined").alias("action"), F.lit("order_quarantined").alias("reason")),
        clock.where("shifted").select(
            F.lit("payments").alias("table_name"), F.col("pmt_ref").alias("row_id"),
            F.lit("corrected").alias("action"),
            F.format_string("paid_at shifted +%dh (region %s)", F.lit(CLOCK_OFFSET_HOURS),
                            F.col("region")).alias("reason")),
        clock.where("quarantined").select(
            F.lit("payments").alias("table_name"), F.col("pmt_ref").alias("row_id"),
            F.lit("quarantined").alias("action"), F.lit("negative_latency").alias("reason")),
        merges.select(
            F.lit("customers").alias("table_name"), F.col("old_id").alias("row_id"),
            F.lit("merged").alias("action"),
            F.concat(F.lit("duplicate identity of "), F.col("new_id")).alias("reason")),
        held.select(
            F.lit("payments").alias("table_name"), F.col("pmt_ref").alias("row_id"),
            F.lit("finance_hold").alias("action"),
            F.concat(F.lit("round-amount merchant "), F.col("merchant_id")).alias("reason")),
    ]
    ledger = reduce(DataFrame.unionByName, ledger_parts)
    fixed_lines = kept.drop("quarantined", "reason")
    return {"lines": fixed_lines, "payments": fixed_payments, "merchants": conformed,
            "products": products, "ledger": ledger, "held": held}


def reconcile_ledger(lines: DataFrame, payments: DataFrame, loaded_lines: DataFrame,
                     loaded_payments: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per table: whether the rows that came in were all either loaded or quarantined.

    Rows in are counted in the raw tables, loaded rows in the repaired ones and
    quarantined rows in the ledger, each by distinct id, so a row that the
    repair lost shows.  Identity merges are counted against lines (customer ids
    live on lines); corrected and held rows stay loaded.
    """
    def ids(table: str, raw: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
        return (raw.agg(F.count_distinct(key).alias("rows_in"))
                .crossJoin(loaded.agg(F.count_distinct(key).alias("loaded")))
                .withColumn("table_name", F.lit(table)))

    counts = ids("lines", lines, loaded_lines, "txn_id").unionByName(
        ids("payments", payments, loaded_payments, "pmt_ref"))
    table = F.when(F.col("table_name") == "customers", F.lit("lines")).otherwise(F.col("table_name"))
    actions = ledger.groupBy(table.alias("table_name")).agg(*[
        F.count_distinct(F.when(F.col("action") == action, F.col("row_id"))).alias(name)
        for action, name in (("quarantined", "quarantined"), ("corrected", "corrected"), ("merged", "merged"),
                             ("finance_hold", "held"))])
    return counts.join(actions, "table_name", "left").fillna(0).select(
        "table_name", "rows_in", "loaded", "quarantined", "corrected", "merged", "held",
        (F.col("rows_in") == F.col("loaded") + F.col("quarantined")).alias("balanced"))


def defect_exposure(lines: DataFrame, products: DataFrame, payments: DataFrame) -> DataFrame:
    """Value quarantined, amount on hold, share of ids merged, share of payments shifted."""
    ql = quarantine_lines(lines, products)
    quarantined = ql.where("quarantined").agg(F.sum(line_net()).alias("quarantined_value"))
    held = finance_hold(payments, lines, products).agg(
        F.sum("amount_reported").alias("held_amount"))
    merged = merge_identities(lines).agg(F.count(F.lit(1)).alias("_losers"))
    known_ids = (lines.where(F.col("cust_signup_ts").isNotNull())
                 .agg(F.count_distinct("customer_id").alias("_ids")))
    clock = correct_clock_cohorts(payments, lines).agg(
        F.count_if("shifted").alias("_shifted"), F.count(F.lit(1)).alias("_known"))
    out = quarantined.crossJoin(held).crossJoin(merged).crossJoin(known_ids).crossJoin(clock)
    return out.select(
        F.coalesce("quarantined_value", F.lit(0.0)).alias("quarantined_value"),
        F.coalesce("held_amount", F.lit(0.0)).alias("held_amount"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("_losers"), F.col("_ids")), F.lit(0.0))
        .alias("merged_id_pct"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("_shifted"), F.col("_known")), F.lit(0.0))
        .alias("shifted_payment_pct"))
