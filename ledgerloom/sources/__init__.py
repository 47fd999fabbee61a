"""Readers for tables and workbooks, and writers for job outputs."""
