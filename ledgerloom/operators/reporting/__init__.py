"""Ledger reports: trial balance, statements, KPIs and variances."""
