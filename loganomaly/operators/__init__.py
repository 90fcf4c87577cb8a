"""DataFrame → DataFrame operators: features, centroids, scoring, reports,
profiles, validation, duplicates, keyed merge, iterative refits, threshold
learning, clustering and classification."""
