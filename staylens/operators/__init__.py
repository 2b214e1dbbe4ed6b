"""DataFrame-to-DataFrame operators: classification, weather, counts, summaries, ranking, messages, checks."""
