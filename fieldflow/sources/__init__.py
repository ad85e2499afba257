"""Readers for tables and raw text formats, and writers for reports and tables."""
