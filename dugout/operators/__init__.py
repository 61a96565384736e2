"""DataFrame -> DataFrame operators: windows, joins, aggregates, filters and scaling."""
