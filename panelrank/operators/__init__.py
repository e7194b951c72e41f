"""DataFrame-to-DataFrame operators: ranking, aggregation, partitioning, fitting."""
