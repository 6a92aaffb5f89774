"""Structured Streaming versions of the jobs. Each resumes from its own state directory on restart."""
