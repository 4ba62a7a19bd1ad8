"""Storage readers and writers for the feed archive, its inventory, flat extracts and tables."""
