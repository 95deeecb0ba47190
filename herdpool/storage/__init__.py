"""Shared storage utilities for scratch tables and atomic publishing of results."""
