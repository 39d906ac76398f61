"""starmart: a PySpark engine that turns scraped hotel search results into a star schema.

Stored result pages or raw scraped listing rows go in; a typed staging table, a hotel
dimension with stable surrogate keys, a calendar dimension and a price fact come out,
batch after batch. Around that core sit reports over the same data: price statistics,
data-quality profiles, sketches, streaming variants and simple models.

Layout:

* ``functions``  column expressions (parsers, calendar, text normal forms)
* ``operators``  DataFrame -> DataFrame operators
* ``sources``    reading inputs and the on-disk table store
* ``plans``      star-schema loads and one job per named query
* ``streaming``  Structured Streaming jobs over the landed raw store
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
