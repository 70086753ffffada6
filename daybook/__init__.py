"""daybook: chat message histories turned into link tables and daily digests with Spark.

The package is a set of DataFrame-to-DataFrame operators (``daybook.operators``) built from
column expressions (``daybook.functions``), table readers (``daybook.sources``), write-side jobs
that import, link and publish (``daybook.plans``) and their streaming forms
(``daybook.streaming``).  ``daybook.jobs`` wires them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
