"""Loading and maintenance of the readings store."""
