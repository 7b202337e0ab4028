"""DataFrame-in, DataFrame-out analyses of the production log."""
