"""Structured Streaming jobs and the merge-by-key sink they share."""
