"""Models trained on posts and documents, each evaluated on held-out data."""
