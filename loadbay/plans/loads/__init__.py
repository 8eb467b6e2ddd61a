"""Jobs that load and maintain target tables."""

from loadbay.plans.loads.customers import (
    apply_late_extracts,
    load_customer_history,
    restate_customer_history,
    upsert_customer_dimension,
)
from loadbay.plans.loads.daily_revenue import refresh_daily_revenue
from loadbay.plans.loads.event_store import maintain_event_store
from loadbay.plans.loads.events import compact_event_files, erase_customer_events
from loadbay.plans.loads.held_lines import retry_held_lines
from loadbay.plans.loads.lines import incremental_load_lines, replace_changed_months
from loadbay.plans.loads.orders import full_load_orders, merge_order_changes
from loadbay.plans.loads.retention import expire_old_events

JOBS = (
    upsert_customer_dimension,
    load_customer_history,
    restate_customer_history,
    apply_late_extracts,
    refresh_daily_revenue,
    erase_customer_events,
    compact_event_files,
    incremental_load_lines,
    replace_changed_months,
    full_load_orders,
    merge_order_changes,
    expire_old_events,
    maintain_event_store,
    retry_held_lines,
)
