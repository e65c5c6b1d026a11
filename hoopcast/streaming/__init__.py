"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and a location for its checkpoint and outputs, and returns the started query.
When restarted with the same location, it resumes from its checkpoint without double-counting rows. Results can arrive
years late, so no job sets a watermark.
"""
