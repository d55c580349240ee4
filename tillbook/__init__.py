"""Retail sales data on Spark: ledger loads, reports, purchase histories, audited changes, stock."""
