"""DataFrame operators that Spark lacks: spatial joins, network traversal, gap filling, regression."""
