"""Reusable DataFrame operators.  They take column names and know nothing
about listings; the reports in :mod:`imobi.plans` hold the domain defaults."""
