"""Analysis of a street tree inventory and which trees the city maintains."""
