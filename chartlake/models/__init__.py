"""Staging, intermediate and mart warehouse models, implemented as DataFrame transformations."""
