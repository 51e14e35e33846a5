"""DataFrame operators over the long hourly panel."""
