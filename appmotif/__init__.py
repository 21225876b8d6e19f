"""appmotif: label, map and explore large mobile-app catalogs with Spark.

The package is a set of DataFrame-to-DataFrame operators plus the jobs that
compose them:

* ``sources``    typed reads of the catalog and its companion tables, and the
                 published tables and exports;
* ``functions``  column expressions (install parsers, matching text, prompts,
                 verdict parsing);
* ``operators``  deduplication, rule classification, rankings, statistics,
                 map exploration, embeddings, PCA, neighbour graphs, t-SNE,
                 audit and usage analytics;
* ``plans``      named jobs over a folder of tables, each returning a
                 DataFrame;
* ``streaming``  Structured Streaming jobs over catalog and usage streams.
"""

__version__ = "0.1.0"
