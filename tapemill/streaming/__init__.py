"""Structured Streaming jobs.

Every job takes a stream, an output location and a checkpoint directory (``progress``). By default it processes all
available input and returns; with ``every="10 seconds"`` it runs until it is stopped or fails. When restarted with
the same checkpoint directory, it resumes where it left off.
"""
