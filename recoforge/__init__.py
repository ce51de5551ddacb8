"""recoforge: title recommendations and catalog analytics as Spark jobs.

The package turns a catalog export, a ratings export, stored title-API
bodies, stored community-pick bodies and saved ranking pages into cleaned
tables, similarity models, ranked recommendations, catalog views and
profiles. Every job is a DataFrame plan: it partitions and shuffles on
Spark, and it answers a whole table of requests in one run.

Layout:

* ``sources``: readers with explicit schemas, JSON and HTML extraction,
  table and CSV sinks.
* ``functions``: column expressions (tokenising, entity decoding, display
  text) shared by the jobs.
* ``operators``: DataFrame-to-DataFrame building blocks (cleaning,
  collaborative and content similarity, top-k ranking, catalog views,
  statistics, sketches, factorisation).
* ``plans``: one function per named job, taking ``(spark, data_dir)``.
* ``streaming``: the same jobs fed by Structured Streaming, restart-safe.
"""

__all__ = ["session"]
