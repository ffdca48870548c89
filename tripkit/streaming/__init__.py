"""Streaming landing of monthly trip files."""
