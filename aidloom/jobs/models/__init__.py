"""Jobs that fit statistical models."""
