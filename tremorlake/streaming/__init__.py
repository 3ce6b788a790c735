"""Structured Streaming jobs over landed raw days and feed answers."""
