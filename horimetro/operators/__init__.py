"""DataFrame-to-DataFrame steps: cleaning, selections, aggregates, plan comparison, reshaping, ranking."""
