"""DataFrame-to-DataFrame operators, one module per message family."""
