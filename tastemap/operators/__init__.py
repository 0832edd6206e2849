"""DataFrame operators: catalog, statistics, scaling, seeds, pools, k-means and ranking."""
