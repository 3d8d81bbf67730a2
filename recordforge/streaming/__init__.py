"""Structured Streaming jobs that keep stored totals current as rows arrive."""
