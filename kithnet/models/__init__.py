"""Models trained on the social graph and event logs."""
