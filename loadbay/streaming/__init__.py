"""Structured Streaming jobs that replay stored tables in arrival order."""

from loadbay.streaming.activity import (
    stream_hourly_totals,
    stream_sessions,
    stream_upsert_last_event,
)
from loadbay.streaming.landing import (
    stream_drop_repeats,
    stream_enrich_purchases,
    stream_land_events,
)
from loadbay.streaming.matches import stream_match_payments
from loadbay.streaming.orders import stream_order_status_totals
from loadbay.streaming.payments import stream_drop_resent_payments

JOBS = (
    stream_hourly_totals,
    stream_sessions,
    stream_upsert_last_event,
    stream_land_events,
    stream_drop_repeats,
    stream_enrich_purchases,
    stream_match_payments,
    stream_order_status_totals,
    stream_drop_resent_payments,
)
