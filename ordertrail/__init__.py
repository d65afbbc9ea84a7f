"""Delivery analytics for an online marketplace, built on Spark DataFrames.

The package turns raw order, item, product, customer, seller and review
extracts into an order timeline, a delivery fact at (order, seller) grain,
versioned warehouse tables, delay-risk scores and dashboard reports.

Layout:
    functions  column expressions (time parsing, day spans, typed casts, rates)
    sources    raw-table readers, CSV readers, versioned table storage, batch export
    operators  DataFrame -> DataFrame steps: timeline, fact, quality, reports,
               distributions, lifecycle, dimensions, the delay model
    plans      whole jobs: the refresh, month backfills and the named jobs
    streaming  Structured Streaming versions of the order, dimension and review jobs
"""

__version__ = "0.1.0"
