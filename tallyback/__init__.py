"""Cleaning, auditing and monitoring of supplier rebate ledgers on Apache Spark."""

__version__ = "0.1.0"
