"""PII detection and redaction using regex patterns and a skip-chain CRF tagger."""
