"""Table-level operators on items, properties and document tables."""
