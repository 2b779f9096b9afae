"""DataFrame-to-DataFrame building blocks: cleaning, relational helpers, profiles."""
