"""DataFrame operators: cleaning, modelling, joins, reports, audits."""
