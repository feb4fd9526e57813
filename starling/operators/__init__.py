"""DataFrame operators: cleaning, features, training, scoring, search and datasets."""
