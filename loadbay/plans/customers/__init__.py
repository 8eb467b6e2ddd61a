"""Jobs that forward-fill, compare and match customer records."""

from loadbay.plans.customers.changes import (
    diff_customer_snapshots,
    fill_forward_contacts,
)
from loadbay.plans.customers.matching import (
    link_customer_identities,
    merge_duplicate_customers,
    similar_customer_pairs,
)
from loadbay.plans.customers.sessions import sessionise_events

JOBS = (
    diff_customer_snapshots,
    fill_forward_contacts,
    link_customer_identities,
    similar_customer_pairs,
    merge_duplicate_customers,
    sessionise_events,
)
