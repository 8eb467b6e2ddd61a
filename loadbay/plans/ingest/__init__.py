"""Jobs that ingest source files into typed tables."""

from loadbay.plans.ingest.order_files import audit_order_files, ingest_order_csv
from loadbay.plans.ingest.payment_files import ingest_payment_json

JOBS = (ingest_order_csv, audit_order_files, ingest_payment_json)
