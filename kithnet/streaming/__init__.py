"""Structured Streaming jobs that keep stored tables current between batch refreshes."""
