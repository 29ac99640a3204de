"""Influence, recommendation and experiment analytics for social networks, on Spark."""
