"""Machine learning models for the archive. Predictive models train on earlier dates and score later ones."""
