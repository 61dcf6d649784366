"""Readers and writers: input tables, CSV files, stored tables, the ledger and the catalog."""
