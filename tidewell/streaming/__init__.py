"""Structured Streaming jobs; each transformation also runs on a batch DataFrame."""
