"""Table-level jobs: compose the operators over a set of source tables."""
