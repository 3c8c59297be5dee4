"""Checkpointed Structured Streaming versions of the Normalize, Publish and Monitor jobs."""
