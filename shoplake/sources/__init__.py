"""Typed scans: CSV exports, lake tables, file inventories and the order topic."""
