"""Batch jobs that read their inputs, run the plans and write the results."""
