"""Models trained on warehouse data. Predictive models train on data before a cutoff and are evaluated after it."""
