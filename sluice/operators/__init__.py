"""DataFrame operators. Each takes and returns DataFrames and is usable with
``df.transform``; none collects rows to the driver."""
