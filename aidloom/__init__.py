"""Spark jobs that build a state-year panel from raw aid, law, governance and shock data."""

__version__ = "0.3.0"
