"""Statistical models. Spark aggregates the data into small matrices, and only those are solved with NumPy."""
