"""Batch jobs that write to the data lake: collection, reloads, merges and maintenance."""
