"""Analysis of college costs and enrollment, and classification of high minority share."""
