"""Typed readers and writers for claim data."""
