"""tabprep: prepare, explore and segment large tables with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``tabprep.operators``),
column-expression helpers (``tabprep.functions``), table readers (``tabprep.sources``),
end-to-end jobs over the housing, shopper, passenger and flower tables
(``tabprep.plans``) and incremental / streaming maintenance of the housing
tables (``tabprep.streaming``).
"""

__version__ = "0.1.0"
