"""Queries for the weekly and monthly store reports, from source filters to final tables."""
