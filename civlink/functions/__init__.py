"""Column expressions used by the linkage: names, dates, similarity, markup."""
