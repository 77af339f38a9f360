"""Listing reports, chart series and the jobs that publish them."""
