"""Structured Streaming jobs over the feeds. Each resumes from its output folder on restart."""
