"""Incremental jobs that merge new deliveries into existing tables instead of rebuilding history."""
