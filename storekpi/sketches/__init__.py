"""Approximate aggregations that use bounded-size sketches to avoid expensive shuffles."""
