"""Batch jobs that read directories or tables and persist their outputs."""
