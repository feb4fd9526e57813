"""Streaming jobs over files as they land."""
