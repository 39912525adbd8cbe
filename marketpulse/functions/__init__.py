"""Column-level building blocks: schemas, event-time text, rules and JSON."""
