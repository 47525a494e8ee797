"""Structured Streaming jobs.

Each job takes a `state` folder for its checkpoint and persistent state. When restarted with the
same folders, it resumes where it stopped, without losing or duplicating rows.
"""
