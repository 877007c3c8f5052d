"""DataFrame operators: cleaning, measures, summaries, ranking, graphs and similarity."""
