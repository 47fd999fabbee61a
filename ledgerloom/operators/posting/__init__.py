"""Generate Actual and Budget ledger postings from sales, headcount and planning rules."""
