"""I/O for input tables, store tables, the station registry, the landing zone and scratch space."""
