"""Generic DataFrame operators with no aid-specific logic. Entity, period and key columns are passed as arguments."""
