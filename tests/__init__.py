"""Tests for the storekpi library."""
