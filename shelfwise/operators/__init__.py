"""DataFrame operators of the catalog: cleaning, features, current catalog,
grouped reports, correlations, ranking and capture history."""
