"""Building blocks that know nothing of routes: intermediate results, ordering, skew and reshaping."""
