"""Structured Streaming jobs that keep tables up to date as new source files arrive.

Aid and disaster records can arrive years late and must not be dropped, so no job sets a watermark. State is
retained on disk indefinitely and grows with the number of distinct keys.
"""
