"""Structured Streaming jobs.

Each job reads the files that have arrived since its last run, updates its tables and returns the
current result. Rerun it with the same `output_dir` to ingest new files. No watermark is set,
because late-arriving lines must always count toward their event date. Results are therefore
independent of arrival order and micro-batch boundaries.
"""
