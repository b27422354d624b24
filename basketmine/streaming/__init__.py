"""basketmine."""
