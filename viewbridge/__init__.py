"""viewbridge: analytics over relational platform tables on Spark.

The library reads tables of one or more relational databases (or their
lake copies), exposes them as SQL views in one Spark session, lets users
register named scalar functions for their columns, and runs the platform's
reporting, identity, hierarchy and streaming jobs as Spark plans.
"""

__version__ = "0.1.0"
