"""DataFrame-to-DataFrame operators: normalization, marts, tables and analytics."""
