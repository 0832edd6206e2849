"""tastemap: a weekly music recommender built from Spark DataFrame operators.

Landed web-API responses about listeners' playlists are validated and flattened into
typed tables, joined to a Parquet track catalog, standardised per listener, clustered
with k-means and ranked against the cluster centres. The picks become weekly playlist
request rows. Every operator is a function from DataFrames to a DataFrame, keyed by
``user_id`` so that one listener and all listeners run through the same plan.
"""

__version__ = "0.1.0"
