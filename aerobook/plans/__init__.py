"""Whole jobs assembled from the operators: the batch run and its incremental forms."""
