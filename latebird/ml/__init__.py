"""Feature vectors, delay models and their validation."""
