"""Utilities for the cluster's shared storage: paths, Parquet writers, small journals and scratch space."""
