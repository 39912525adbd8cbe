"""DataFrame -> DataFrame operators of the marketplace pipeline."""
