"""Streaming jobs: the landing folder as a file stream, and a running route summary."""
