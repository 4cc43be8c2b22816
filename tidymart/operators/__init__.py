"""Table operators: deduplication, data-quality checks, profiles, joins and sketches."""
