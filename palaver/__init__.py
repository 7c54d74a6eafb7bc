"""palaver: support-chat and site-visitor analytics on Spark.

Every job is a plain ``DataFrame -> DataFrame`` function over the chat tables
(threads, messages, hits, page views, visitors, agents, departments, ...).
``palaver.operators`` holds the transformations, ``palaver.sources`` reads and
ingests tables, ``palaver.plans`` runs named jobs over a folder of tables and
``palaver.streaming`` keeps results current from streams.
"""

__version__ = "0.1.0"
