"""Read tables and feeds, publish snapshots, and materialize intermediate results."""
