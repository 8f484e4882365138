"""dinerec: restaurant recommendation on Spark.

Two recommenders over a business catalog and a review feed:

* a content model: TF-IDF vectors over category tags, signed user profiles and
  cosine scores, all as DataFrame expressions;
* a collaborative model: explicit-feedback ALS from Spark MLlib, tuned by
  cross-validation.

The package is organised by layer:

``sources``    declared-schema readers, validated ingest and model storage;
``functions``  column expressions (tag parsing, hash split, sparse dot products);
``operators``  DataFrame -> DataFrame building blocks (filters, indexes, features,
               profiles, scoring, ranking, metrics, ALS, approximate statistics);
``plans``      end-to-end pipelines and the ``(spark, tables_dir)`` jobs;
``streaming``  Structured Streaming versions of ingest, counts, profiles and serving.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
