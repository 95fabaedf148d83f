"""Streaming jobs. Each processes the available input and resumes from its checkpoint on the next run."""
