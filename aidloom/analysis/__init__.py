"""Analyses of the study's tables, implemented as DataFrame transformations."""
