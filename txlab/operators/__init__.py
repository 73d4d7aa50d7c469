"""DataFrame operators: as-of join, newest row per key, profiles, metrics,
promotion replay, seeded sampling, everyday table operations and user
pandas transformations."""
