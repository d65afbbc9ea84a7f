"""Column expressions shared by every operator. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from ordertrail.functions.ids import full_id, full_ids, short_ids
from ordertrail.functions.timeline import (
    WALL_TIME_REGEX,
    calendar_days,
    days_between,
    delivery_status_label,
    is_delayed,
    parse_wall_time,
    purchase_month,
)
from ordertrail.functions.typed import to_cents, zip_prefix_int, review_score_int
from ordertrail.functions.rates import delay_rate_aggs, delay_rate_pct

__all__ = [
    "full_id",
    "full_ids",
    "short_ids",
    "WALL_TIME_REGEX",
    "calendar_days",
    "days_between",
    "delivery_status_label",
    "is_delayed",
    "parse_wall_time",
    "purchase_month",
    "to_cents",
    "zip_prefix_int",
    "review_score_int",
    "delay_rate_aggs",
    "delay_rate_pct",
]
