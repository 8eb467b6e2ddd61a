"""PySpark batch and streaming ETL jobs for an order data warehouse."""
