"""Spark analytics over geotagged photo and video posts.

The package turns raw crawled post records (nested JSON) into a typed clean
table and answers questions about it: place extents, most viewed posts, owner
itineraries, location clusters and their quality, tag popularity, monthly
activity and recently active owners.  Every analysis is a plain function from
DataFrame to DataFrame, so analyses compose with ``DataFrame.transform`` and
Catalyst sees one plan from the Parquet scan to the result.

Layout:

``sources``    raw schema, JSON Lines readers, feed line parsing, CSV sink
``functions``  column expressions shared by the operators
``operators``  the analyses themselves (lazy DataFrame functions)
``plans``      whole jobs: load/clean/store, feed upserts, cluster maps, and
               the named queries over a folder of tables
``streaming``  Structured Streaming versions of ingest and the aggregates
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
