"""Table, feed and constraint definitions."""
