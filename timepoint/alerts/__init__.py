"""Service alert analytics: version history, route disruptions and delay impact."""
