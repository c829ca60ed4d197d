"""DataFrame -> DataFrame operators; none collects rows to the driver."""
