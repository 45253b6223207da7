"""Storage-facing code: tables, file listings, line reading and the event store."""
