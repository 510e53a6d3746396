"""Analysis of weekly game attendance and its predictors."""
