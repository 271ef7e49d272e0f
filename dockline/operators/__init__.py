"""DataFrame -> DataFrame operators that build the warehouse models."""
