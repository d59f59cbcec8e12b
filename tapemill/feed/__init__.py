"""Decoding, encoding and health checks for the exchange feed's JSON messages."""
