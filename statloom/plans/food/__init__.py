"""Analysis of food consumption by area and classification of diets as Asian or non-Asian."""
