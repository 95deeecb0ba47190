"""Batch jobs that combine operators and publish their results. Every job can be rerun safely."""
