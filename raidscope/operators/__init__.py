"""DataFrame -> DataFrame transforms: the query semantics, independent of storage."""
