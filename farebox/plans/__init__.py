"""The taxi pipeline: configuration, silver and gold steps, queries, models and the
incremental refresh."""
