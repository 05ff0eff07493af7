"""DataFrame operators of the archive: reads, routing, shapes, sequences, transforms."""
