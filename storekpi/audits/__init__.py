"""Audits of source data quality and its impact on the reports."""
