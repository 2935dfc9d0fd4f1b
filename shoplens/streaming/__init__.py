"""Structured Streaming jobs that keep marts current as rows arrive."""

from shoplens.streaming.live_marts import (
    read_stream,
    start_country_gmv,
    start_monthly_active_users,
    start_purchase_funnel,
    stream_country_gmv,
    stream_monthly_active_users,
    stream_purchase_funnel,
)

__all__ = [
    "read_stream",
    "start_country_gmv",
    "start_monthly_active_users",
    "start_purchase_funnel",
    "stream_country_gmv",
    "stream_monthly_active_users",
    "stream_purchase_funnel",
]
