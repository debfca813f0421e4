"""Models that predict missing values and links in the network, each evaluated on held-out rows."""
