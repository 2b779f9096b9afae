"""Incremental cleaning and marts over trip record files as they arrive."""
