"""DataFrame operators: the registry, scoring, accuracy and reports."""
