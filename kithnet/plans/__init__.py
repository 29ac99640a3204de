"""Batch jobs: each reads from given locations, chains operators and publishes the result."""
