"""Dashboard filter and panel queries."""
