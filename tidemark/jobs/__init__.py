"""Scheduled batch jobs that run operators and maintain logs, reports and tables."""
