"""Jobs that build the study tables, from the spine to the analysis panel."""
