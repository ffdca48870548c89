"""Readers for trip files, the zone lookup, table folders and JDBC tables."""
