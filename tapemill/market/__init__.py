"""DataFrame transformations for market analytics: rollups, quotes, the order book and prices."""
