"""Movie and user similarity, and the recommendations based on it."""
