"""Readers and writers for input tables, response pages, handoff files, catalog tables and JDBC."""
