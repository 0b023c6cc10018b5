"""DataFrame -> DataFrame steps of the detection jobs."""
