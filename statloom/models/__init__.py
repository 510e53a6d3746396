"""Models that fit all resamples of a design at once, and the workflows that tune them."""
