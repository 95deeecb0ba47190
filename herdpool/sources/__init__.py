"""Readers for the pool's tables, shares, workbooks, breed lists and exports."""
