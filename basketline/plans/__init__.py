"""Batch jobs that combine the operators with I/O and validation."""
