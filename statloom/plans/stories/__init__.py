"""Story segmentation, keyword extraction and topic modeling for books."""
