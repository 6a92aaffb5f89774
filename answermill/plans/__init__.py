"""Batch jobs: each reads from a store, applies operators and writes its result."""
