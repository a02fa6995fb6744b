"""DataFrame-to-DataFrame operators on bars, metrics and landed tables."""
