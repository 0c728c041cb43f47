"""DataFrame transformations. Each handles all symbols, products or issuers in one query plan."""
