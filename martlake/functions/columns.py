"""Column expressions shared by the jobs; all stay inside whole-stage codegen."""

from __future__ import annotations

from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight canonical merchant categories.
CANONICAL_CATEGORIES = (
    "Home & Living", "Electronics", "Apparel", "Beauty",
    "Sports & Outdoor", "Toys & Kids", "Grocery", "Pet Supplies",
)

# Lower-cased, trimmed category labels and the canonical name each maps to.
CATEGORY_MAP = {
    "electronics": "Electronics",
    "beauty": "Beauty",
    "grocery": "Grocery",
    "grocary": "Grocery",
    "apparel": "Apparel",
    "home & living": "Home & Living",
    "toys & kids": "Toys & Kids",
    "toys and kids": "Toys & Kids",
    "sports & outdoor": "Sports & Outdoor",
    "pet supplies": "Pet Supplies",
}

# Weekday numbering: Monday = 0 ... Sunday = 6.
WEEKDAYS = (0, 1, 2, 3, 4, 5, 6)


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_net(qty="qty", unit_price="unit_price", discount="discount") -> Column:
    """Net value of an order line, unrounded: qty * unit_price * (1 - discount)."""
    return col_(qty) * col_(unit_price) * (F.lit(1.0) - col_(discount))


def clean_status(c="status") -> Column:
    return F.lower(F.trim(col_(c)))


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def clean_category(c, mapping: dict | None = None) -> Column:
    """Dictionary clean-up: match on lower(trim(label)); pass other labels trimmed.

    Never fuzzy; inner runs of spaces are kept; null stays null.
    """
    mapping = CATEGORY_MAP if mapping is None else mapping
    label = col_(c)
    return F.coalesce(F.try_element_at(_map_literal(mapping), F.lower(F.trim(label))),
                      F.trim(label))


def strict_category(c, mapping: dict | None = None,
                    canonical=CANONICAL_CATEGORIES) -> Column:
    """Clean a label and fail the job when the result is not canonical."""
    cleaned = clean_category(c, mapping)
    return F.when(cleaned.isin(*canonical), cleaned).otherwise(
        F.raise_error(F.concat(F.lit("unmapped category label: "),
                               F.coalesce(col_(c), F.lit("NULL")))))


def weekday(c) -> Column:
    """Day of week with Monday = 0 to Sunday = 6."""
    return F.weekday(col_(c))


def dow_sunday0(c) -> Column:
    """Day of week with Sunday = 0 to Saturday = 6."""
    return F.dayofweek(col_(c)) - 1


def month_start(c) -> Column:
    return F.trunc(col_(c).cast("date"), "month")


def quarter_start(c) -> Column:
    return F.trunc(col_(c).cast("date"), "quarter")


def hours_between(start, end) -> Column:
    """Elapsed hours from start to end as a fraction (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end)) / F.lit(3.6e9)


def whole_days_between(start, end) -> Column:
    """Whole 24-hour periods from start to end (14 hours gives 0)."""
    return F.timestamp_diff("DAY", col_(start), col_(end))


def add_hours(ts, hours) -> Column:
    return F.timestamp_add("HOUR", hours if isinstance(hours, Column) else F.lit(hours), col_(ts))


def safe_pct(num, den) -> Column:
    """100 * num / den, or 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(col_(num) * F.lit(100.0), col_(den)), F.lit(0.0))


def safe_div(num, den, default=0.0) -> Column:
    out = F.try_divide(col_(num).cast("double"), col_(den))
    return out if default is None else F.coalesce(out, F.lit(default))


def all_true(*preds: Column) -> Column:
    return reduce(lambda a, b: a & b, preds)


def any_true(*preds: Column) -> Column:
    return reduce(lambda a, b: a | b, preds)


def hashed_uniform(*parts) -> Column:
    """A reproducible uniform draw in (0, 1) from the text ``a:b:c``.

    u = (first 8 hex digits of md5 + 0.5) / 2^32; it depends only on the
    inputs, never on partitioning or task order.
    """
    text = F.concat_ws(":", *[F.lit(p) if not isinstance(p, (Column, str)) or
                               (isinstance(p, str) and p.startswith("'")) else col_(p)
                               for p in parts])
    digits = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (digits + F.lit(0.5)) / F.lit(4294967296.0)


def hashed_normal(*parts) -> Column:
    """A reproducible standard normal draw (Box-Muller on two hashed uniforms)."""
    u1 = hashed_uniform(*parts, F.lit("u1"))
    u2 = hashed_uniform(*parts, F.lit("u2"))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(6.283185307179586) * u2)
