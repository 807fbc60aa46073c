"""DataFrame -> DataFrame building blocks of the board analytics, grouped by topic."""
