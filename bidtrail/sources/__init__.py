"""Readers and writers for source tables, CSV, JDBC, warehouse tables and scratch space."""
