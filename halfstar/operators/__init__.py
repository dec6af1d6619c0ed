"""DataFrame-in, DataFrame-out building blocks: joins, summaries, rankings, features and splits."""
