"""Jobs that chain operators: warehouse builds, repairs, refreshes and per-query runners."""
