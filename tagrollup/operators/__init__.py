"""DataFrame-to-DataFrame operators: filters, joins, rollups, versions, profiles and sketches."""
