"""DataFrame-to-DataFrame operators of the feed-ranking engine."""
