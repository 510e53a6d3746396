"""Analysis of monthly brewing materials and sugar usage per unit of malt."""
