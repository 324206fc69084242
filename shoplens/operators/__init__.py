"""DataFrame -> DataFrame operators: marts, reports, quality checks and order aggregates."""
