"""Equity factor analytics on Spark.

From landed tables of daily price deliveries, a market index, index-member snapshots and
eight fundamental feeds, the package builds a monthly panel of 36 factors per symbol,
standardises them within sectors, combines them into seven group scores and one alpha
score weighted by their trailing information coefficient, and reports on the result.
Every step is a DataFrame transformation that runs on a Spark cluster.
"""

__version__ = "0.1.0"
