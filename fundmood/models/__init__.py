"""Models trained with Spark on ratings, headlines and funding records."""
