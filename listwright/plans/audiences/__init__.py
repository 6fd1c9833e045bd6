"""Selection and sizing of compliant audiences."""
