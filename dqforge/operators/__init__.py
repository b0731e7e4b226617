"""DataFrame-to-DataFrame operators of the quality engine."""
