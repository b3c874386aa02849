"""Column-level functions (labels, dates, money, reproducible draws)."""

from martlake.functions.columns import (CANONICAL_CATEGORIES, CATEGORY_MAP, add_hours,
                                        clean_category, clean_status, dow_sunday0,
                                        hashed_normal, hashed_uniform, hours_between, line_net,
                                        month_start, quarter_start, safe_div, safe_pct,
                                        strict_category, weekday, whole_days_between)

__all__ = [
    "CANONICAL_CATEGORIES", "CATEGORY_MAP", "add_hours", "clean_category", "clean_status",
    "dow_sunday0", "hashed_normal", "hashed_uniform", "hours_between", "line_net",
    "month_start", "quarter_start", "safe_div", "safe_pct", "strict_category", "weekday",
    "whole_days_between",
]
