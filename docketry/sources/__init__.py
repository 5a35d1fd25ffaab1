"""Readers and writers for tables, individual files, CSV ledgers and the live service."""
