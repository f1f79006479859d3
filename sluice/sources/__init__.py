"""Table and stream sources, and the sinks that store job results."""
