"""Analysis of ranked songs and their points by year and gender."""
