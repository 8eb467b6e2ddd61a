"""Aggregation and ranking report jobs."""

from loadbay.plans.reports.events import event_subtotals, pivot_event_counts
from loadbay.plans.reports.sales import (
    largest_orders,
    order_cube,
    revenue_by_nation_year,
    summarise_order_lines,
    top_products_per_category,
)

JOBS = (
    event_subtotals,
    pivot_event_counts,
    revenue_by_nation_year,
    summarise_order_lines,
    order_cube,
    top_products_per_category,
    largest_orders,
)
