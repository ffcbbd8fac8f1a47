"""Reading exports with fixed schemas and publishing migrated tables."""
