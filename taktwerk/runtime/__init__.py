"""Utilities for the Spark session, its shared scratch directory and file system access."""
