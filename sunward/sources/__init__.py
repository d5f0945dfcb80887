"""Readers for raw tables and files, and storage for tables, views and intermediate data."""
