"""Jobs that monitor large feeds using bounded-size sketches."""

from loadbay.plans.estimates.sketches import (
    approx_active_customers,
    approx_amount_quantiles,
    find_hot_keys,
)

JOBS = (approx_active_customers, approx_amount_quantiles, find_hot_keys)
