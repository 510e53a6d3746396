"""Analysis of school vaccination coverage by state."""
