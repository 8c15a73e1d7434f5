"""DataFrame -> DataFrame building blocks: filters, joins, aggregates, ordering, merges."""
