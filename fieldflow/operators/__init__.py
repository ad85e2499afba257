"""DataFrame-to-DataFrame operators: relational, graph search, ordered sequences, tracking."""
