"""DataFrame -> DataFrame operators: cleaning, joins, sorting and checks."""
