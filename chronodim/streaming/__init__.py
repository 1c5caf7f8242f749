"""Structured Streaming jobs over the update stream."""
