"""xdrlens: subscriber engagement, network experience and satisfaction scoring on Spark.

The library turns raw mobile-data session records into per-subscriber engagement
features and per-session experience features, scales and clusters them, scores
every row by its distance from the weakest cluster, and splits the scores into
two satisfaction segments.  Fitted models are stored as small centre tables so
that new sessions and score requests can be labelled without refitting.

Every operator is a plain function over Spark DataFrames built from Spark SQL
expressions; runnable jobs that read a folder of tables live in
:mod:`xdrlens.plans`.
"""

__all__ = ["schema"]
