"""Readers and writers for the warehouse, staging tables, CSV files and tables that are updated in place."""
