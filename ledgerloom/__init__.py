"""Spark pipelines that turn messy profit-and-loss workbooks into ledgers, statements and KPIs."""

__version__ = "0.1.0"
