"""Readers: stored tables, raw JSON snapshots, partner workbooks and CSV files."""
