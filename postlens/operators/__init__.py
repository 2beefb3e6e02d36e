"""DataFrame operators: cleaning, features, ranking, scoring, metrics, explanation."""
