"""DataFrame-to-DataFrame transformations that do not write any output."""
