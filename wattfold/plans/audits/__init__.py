"""Settlement audits for dropped, double-counted and invalid data."""
