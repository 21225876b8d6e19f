"""Typed reads of the input tables, published tables and exports."""
