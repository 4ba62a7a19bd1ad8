"""Feed data quality checks: conformance, duplicates, outages and implausible readings."""
