"""DataFrame-to-DataFrame operators: cleaning, bridges, deliveries, merges, reports, star schema and layout."""
