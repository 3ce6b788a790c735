"""Jobs: each reads the lake's tables, runs operators and writes or returns results."""
