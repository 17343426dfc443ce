"""Machine learning models for ratings, user preferences, genres and box office performance."""
