"""The star schema: the standardized ledger view, its dimensions and their data quality checks."""
