"""Readers: landed CSV text with provenance, stored tables, JDBC tables."""
