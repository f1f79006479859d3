"""Structured Streaming forms of the keyed operators, and the jobs that run
them from a landing folder or a broker topic with a checkpoint."""
