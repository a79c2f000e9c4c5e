"""DataFrame-in, DataFrame-out operators of the origin-and-destination engine."""
