"""DataFrame-to-DataFrame transformations that neither publish output nor depend on table paths."""
