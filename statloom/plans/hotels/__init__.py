"""Classification of hotel stays by whether they include children."""
