"""shelfwise: Spark-native analytics for online store game catalogs.

The library cleans raw listing captures, derives price, rating, owner and
success features, keeps a current catalog of the latest capture per game,
reports on success by genre, tier, publisher and more, measures
correlations, fits score weights and free-versus-paid classifiers, and
exports result files.  Every operator is a function over Spark DataFrames;
the ``plans`` package wires them to the stored tables.
"""

__version__ = "0.1.0"
