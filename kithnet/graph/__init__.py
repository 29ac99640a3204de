"""Graph algorithms over edge lists, implemented as joins and aggregations."""
