"""DataFrame-to-DataFrame claim operators."""
