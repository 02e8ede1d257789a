"""DataFrame-to-DataFrame operators: repair, cells, joins, aggregates and checks."""
