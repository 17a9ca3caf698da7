"""Batch jobs that run on a schedule or manually."""
