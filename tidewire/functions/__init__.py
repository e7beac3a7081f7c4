"""Column expressions (and one HTML reader used inside tasks) shared by the operators."""
