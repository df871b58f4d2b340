"""Readers for tables, text exports and zip archives, and storage for job output tables."""
