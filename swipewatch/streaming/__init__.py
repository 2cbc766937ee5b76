"""Structured Streaming jobs.

By default a job processes all available messages, stops, and returns the table that it maintains. Rerunning it
with the same ``output`` resumes from its checkpoint. See :class:`runner.StreamOptions` for reading
from a broker and for running continuously.
"""
