"""Reports on box office, ratings and audiences."""
