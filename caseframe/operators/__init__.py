"""DataFrame operators: filters, projections, joins, aggregations, windows."""
