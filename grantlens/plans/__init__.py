"""Composite jobs assembled from several operators (report assembly, change sets)."""
