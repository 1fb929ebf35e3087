"""Intermediate steps of the reports, for tracing a metric back to its source rows.

Each view applies one business rule using the same predicate or formula as the reports. Filter the
result by the store, merchant or day in question.
"""
