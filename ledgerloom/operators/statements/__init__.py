"""Cleaning, unpivoting, validation and versioning of wide-format profit-and-loss statements."""
