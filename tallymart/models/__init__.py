"""Predictive models for the operations team. Each is trained only on data available at its cutoff."""
