"""Structured Streaming jobs. Each resumes from its checkpoint, processes the available data, and stops."""
