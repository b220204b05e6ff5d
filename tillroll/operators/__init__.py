"""DataFrame operators: cleaning, joins, marts, reports and analyses."""
