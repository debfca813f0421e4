"""DataFrame builders, assertion helpers and pure-Python reference implementations."""
