"""gapscope: market-gap analytics for business-licence records on Spark.

Landed licence records are staged (cleaned, classified by industry code and
placed on the map), modelled as a star schema, and scored per city, ZIP code and
business category for saturation, opportunity and competitor density.  All work
is expressed with DataFrame operations so it runs unchanged from a laptop to a
large cluster.
"""

__version__ = "0.4.0"
