"""Descriptive analysis jobs for aid, laws, conflicts and ratings."""
