"""Consumer lending batch jobs, composed from the operators."""
