"""Jobs that parse, standardise, deduplicate and reshape raw rows."""

from loadbay.plans.cleaning.customers import (
    lookup_customer_country,
    standardise_customer_text,
    type_customer_fields,
    union_business_partners,
)
from loadbay.plans.cleaning.lines import (
    filter_discounted_lines,
    latest_order_lines,
    unpivot_line_measures,
)
from loadbay.plans.cleaning.payloads import expand_event_props, flatten_payment_fees

JOBS = (
    type_customer_fields,
    standardise_customer_text,
    lookup_customer_country,
    union_business_partners,
    filter_discounted_lines,
    latest_order_lines,
    unpivot_line_measures,
    expand_event_props,
    flatten_payment_fees,
)
