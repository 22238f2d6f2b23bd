"""Operators over DataFrames: profiling, cleaning, encoding, sampling, models."""
