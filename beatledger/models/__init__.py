"""Models for prediction, clustering and scan statistics."""
