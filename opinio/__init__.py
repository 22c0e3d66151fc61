"""opinio: review-sentiment analytics on Spark.

The package turns raw review records and landed JSON review lines into
processed reviews, text features, trained sentiment classifiers, model
evaluations and published document collections.  Everything is expressed
with DataFrame operations and MLlib stages so that Spark plans, partitions
and shuffles the work.

Layout:

* ``functions``  -- ``Column -> Column`` building blocks (sentiment rule,
  text cleaning, tokenization, hashing keys).
* ``sources``    -- table readers, the JSON feed parser and document sinks.
* ``operators``  -- ``DataFrame -> DataFrame`` operators.
* ``plans``      -- end-to-end jobs and named queries over a data folder.
* ``streaming``  -- Structured Streaming jobs over the landing feed.
"""

__version__ = "0.1.0"
