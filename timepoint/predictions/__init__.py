"""Trip update analysis: published delays and prediction accuracy."""
