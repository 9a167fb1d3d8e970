"""DataFrame-to-DataFrame operators: ordering, cleaning, joins, privacy, validation, analytics."""
