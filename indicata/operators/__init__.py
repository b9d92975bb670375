"""DataFrame-to-DataFrame operators: quality, audits, aggregates, ranking, profiling,
snapshots and models. None of them collects row data to the driver."""
