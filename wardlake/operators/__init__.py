"""DataFrame operators that work on any schema."""
