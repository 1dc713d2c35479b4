"""Batch reports on topics and their consumer jobs, implemented as DataFrame transformations."""
