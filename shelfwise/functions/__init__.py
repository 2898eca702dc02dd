"""Column functions shared by batch and streaming jobs."""

from shelfwise.functions.scalar import (
    availability_flag,
    beta_cdf,
    beta_percentile,
    blend_score,
    discount_percent,
    discounted_price,
    event_day,
    event_time_text,
    parse_event_time,
    price_elasticity,
    smoothed_rate,
    stock_flag,
)

__all__ = [
    "availability_flag",
    "beta_cdf",
    "beta_percentile",
    "blend_score",
    "discount_percent",
    "discounted_price",
    "event_day",
    "event_time_text",
    "parse_event_time",
    "price_elasticity",
    "smoothed_rate",
    "stock_flag",
]
