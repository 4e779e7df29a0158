"""Graph analysis of customer accounts linked by shared email addresses."""
