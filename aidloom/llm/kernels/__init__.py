"""Array kernels that run inside tasks on one bounded-size batch or shard at a time."""
