"""DataFrame-to-DataFrame operators of the outage risk jobs."""
