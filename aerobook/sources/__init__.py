"""Readers for the raw inputs: airport list, booking workbooks and CSV exports."""
