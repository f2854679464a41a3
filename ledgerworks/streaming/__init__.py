"""Continuously running jobs over the cash ledger."""
