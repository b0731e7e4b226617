"""Readers and writers for zone tables, landing listings, CSV, XLSX and link lists."""
