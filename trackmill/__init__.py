"""Spark jobs that load raw issue-tracker JSON into a warehouse and build delivery reports."""

__version__ = "0.1.0"
