"""Readers for the stored loyalty tables, staged CSV text and exports."""
