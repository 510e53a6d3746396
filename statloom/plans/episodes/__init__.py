"""Analysis of which speakers and creators predict a series' episode ratings."""
