"""DataFrame -> DataFrame operators of the deals engine."""
