"""Jobs that derive order-level history and financial metrics."""

from loadbay.plans.orders.enrichment import (
    allocate_freight,
    convert_order_currency,
    orders_with_customer_as_of,
    running_customer_totals,
)
from loadbay.plans.orders.history import (
    daily_order_backlog,
    order_change_audit,
    order_milestones,
    order_restatements,
)

JOBS = (
    running_customer_totals,
    orders_with_customer_as_of,
    convert_order_currency,
    allocate_freight,
    order_milestones,
    daily_order_backlog,
    order_restatements,
    order_change_audit,
)
