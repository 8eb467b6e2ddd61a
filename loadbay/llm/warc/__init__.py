"""Web archives (WARC, ISO 28500) as a Spark data source."""
