"""DataFrame-to-DataFrame operators of the raw, bronze, silver, history and gold layers."""
