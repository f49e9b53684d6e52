"""strata: layered snapshot tables on Spark.

Repeated snapshots of XML and JSON feeds of food-business hygiene ratings are
landed as raw responses, shredded into typed bronze observations, folded into
type 2 slowly changing dimension history (silver) and published as current-state
tables (gold).  Every step is a Spark DataFrame transformation, a Structured
Streaming query or a Python data source, so the same code runs on a laptop and
on a cluster.

Subpackages:

* ``functions`` - column expressions: XML and JSON shredding, text forms.
* ``operators`` - DataFrame-to-DataFrame operators: tie collapse, SCD2 history,
  incremental history folds, connected components, bounded broadcasts.
* ``sources`` - table readers and writers, the HTTP data sources and the
  distributed document fetch.
* ``streaming`` - incremental bronze and silver maintenance with checkpoints.
* ``plans`` - the jobs and reports built from the pieces above.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
