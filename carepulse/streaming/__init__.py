"""Structured Streaming jobs over the admissions and bills feeds."""
