"""The named jobs, each a function of (spark, tables_dir) returning a DataFrame.

- ``headlines``: the headline topic (decoding, entity word counts, de-duplication, per-source rates).
- ``articles``: fetched API and forum articles (validation, host rule, collector and publishers).
- ``corpus``: the scraped corpus and training files (cleaning, CSV round trips, splits, label encoding).
- ``pages``: stored rating-site pages (listing links, story fields, labelled article cards).
- ``models``: training, evaluation and scoring of the sentiment, bias and topic classifiers.
- ``training``: from stored pages to a saved bias model in one job.
- ``vectors``: word vectors learned from the training texts, token lookup and pooling.
- ``results``: the JSON result topic (decoding, dashboard reads) and hold-out evaluation.
- ``streams``: Structured Streaming jobs and the batch analysis feed.

Where a job's result can be stated exactly, a ``*_SQL`` constant beside it
states it in DuckDB SQL over views named like the tables.
"""
