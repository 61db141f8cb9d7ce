"""Readers and writers for the order tables and CSV exports."""
