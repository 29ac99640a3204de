"""Readers and writers: files, databases, the serving store and scratch space."""
