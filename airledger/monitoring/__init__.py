"""Reports on the health of polling, loading and the station registry."""
