"""Readers of the input tables and the store the jobs write to."""
