"""Readers, writers and the state that jobs persist between runs."""
