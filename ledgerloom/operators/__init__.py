"""Composable DataFrame-to-DataFrame transformations.

Operators take no paths. Most are lazy; the few that reuse or iterate on a result stage it in the shared directory.
"""
