"""Jobs that build facts, dimensions and marts, and export data."""

from loadbay.plans.warehouse.balances import monthly_customer_balances
from loadbay.plans.warehouse.copies import mask_customer_extracts, sample_whole_orders
from loadbay.plans.warehouse.customer_mart import build_customer_mart
from loadbay.plans.warehouse.dimensions import (
    build_date_dimension,
    infer_missing_customers,
    product_surrogate_keys,
)
from loadbay.plans.warehouse.exports import export_nested_orders, export_order_csv
from loadbay.plans.warehouse.nightly import nightly_warehouse_load
from loadbay.plans.warehouse.sales_fact import build_sales_fact
from loadbay.plans.warehouse.sales_refresh import refresh_sales_fact

JOBS = (
    monthly_customer_balances,
    sample_whole_orders,
    mask_customer_extracts,
    build_date_dimension,
    product_surrogate_keys,
    infer_missing_customers,
    export_nested_orders,
    export_order_csv,
    nightly_warehouse_load,
    build_sales_fact,
    refresh_sales_fact,
    build_customer_mart,
)
