"""Column-level functions: headers, payload paths, ids, instants, predicates."""
