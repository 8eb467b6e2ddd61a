"""Readers that enforce a declared schema on their input."""
