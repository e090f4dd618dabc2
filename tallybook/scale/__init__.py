"""Joins, running totals and graph algorithms that scale under heavy key skew."""
