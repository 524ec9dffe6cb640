"""Jobs that gap-fill, rebase and extrapolate time series."""
