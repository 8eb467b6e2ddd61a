"""Jobs for feed quality checks and cross-table reconciliation."""

from loadbay.plans.quality.drift import measure_line_drift, profile_text_patterns
from loadbay.plans.quality.feeds import feed_arrival_lag, feed_volume_alerts
from loadbay.plans.quality.keys import check_foreign_keys, check_unique_keys
from loadbay.plans.quality.lines import (
    orphan_order_lines,
    profile_order_lines,
    validate_order_lines,
)
from loadbay.plans.quality.messages import (
    duplicate_payloads,
    payment_schema_drift,
    queue_offset_gaps,
)
from loadbay.plans.quality.outliers import flag_unusual_lines
from loadbay.plans.quality.reconciliation import (
    reconcile_loaded_orders,
    reconcile_order_totals,
    reconcile_payments,
)
from loadbay.plans.quality.transitions import check_status_transitions

JOBS = (
    profile_text_patterns,
    measure_line_drift,
    feed_volume_alerts,
    feed_arrival_lag,
    check_foreign_keys,
    check_unique_keys,
    profile_order_lines,
    validate_order_lines,
    orphan_order_lines,
    duplicate_payloads,
    queue_offset_gaps,
    payment_schema_drift,
    flag_unusual_lines,
    reconcile_loaded_orders,
    reconcile_order_totals,
    reconcile_payments,
    check_status_transitions,
)
