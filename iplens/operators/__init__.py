"""DataFrame-to-DataFrame operators: range joins, keyed counts, locations, text, ordering."""
