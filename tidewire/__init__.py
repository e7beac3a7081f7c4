"""tidewire: headline analytics on Spark.

Turns stored web pages, CSV corpora and a topic of (source host, headline)
records into validated feeds, labelled training corpora, text classifiers,
per-headline labels and running named-entity word counts. Every job is a
DataFrame -> DataFrame function (or a Structured Streaming query) built from
Spark's own operators, so Catalyst plans it and the work scales with the
cluster.
"""

__version__ = "0.1.0"
