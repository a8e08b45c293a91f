"""brewlake: a Spark-native bronze/silver/gold lake for brewery records.

Raw brewery records arrive as paged JSON API responses or as JSON-lines files in
a bronze area. brewlake lands them in bronze, cleans them into a silver layer
partitioned by country/state/city, and publishes per-(brewery_type, state)
counts as dated gold snapshots. Every step is a DataFrame function; the jobs in
``brewlake.plans`` chain them.
"""

__version__ = "0.1.0"
