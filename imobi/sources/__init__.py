"""Readers of the listing tables and of raw listing export files."""
