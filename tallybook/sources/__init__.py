"""Readers for input tables and spreadsheet exports, and storage for result tables."""
