"""Models that train on the source tables and score every account, post or video."""
