"""DataFrame-to-DataFrame steps of the Normalize, Publish and Monitor jobs."""
