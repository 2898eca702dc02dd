"""shelfwise: storefront analytics on Spark.

Turns clickstream, storefront requests and product feeds into sellability
scores, suggested prices, price elasticity and stock levels; merges them into
one serving catalog in batch or with Structured Streaming; and answers text,
vector and hybrid search, facets, fuzzy autocomplete and featured-product
requests as ordinary DataFrame joins over that catalog.

Every public operator takes and returns DataFrames (or Columns for the scalar
functions in ``shelfwise.functions``), so batch and streaming jobs share the
same transforms.
"""

__version__ = "0.1.0"
