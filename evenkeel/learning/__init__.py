"""Machine learning models for suggestions, predictions and rankings that the business rules do not cover."""
