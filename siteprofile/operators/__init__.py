"""DataFrame-to-DataFrame operators. None of them writes or collects data."""
