"""Schema-agnostic DataFrame operators: ids, reshaping, entities, changes,
protection of sensitive columns, and data-quality checks."""
