"""Zone-level jobs composed from the operators."""
