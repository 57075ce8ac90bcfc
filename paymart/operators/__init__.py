"""DataFrame-to-DataFrame transformations: staging, models, marts, reports, checks, repairs."""
