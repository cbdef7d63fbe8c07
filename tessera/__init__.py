"""tessera: data jobs over Spark DataFrames and streams.

The library is a set of plain functions from DataFrames to DataFrames,
grouped by what they work on:

* ``tessera.sources``   - readers with explicit schemas and writers
* ``tessera.functions`` - column expressions shared by the operators
* ``tessera.operators`` - reusable table operators (relational helpers,
  event counts, integrity checks, table changes, clustering, text
  features, learning, offer comparison)
* ``tessera.plans``     - named jobs that read a folder of tables and
  return a result DataFrame
* ``tessera.streaming`` - Structured Streaming versions of the jobs that
  keep a result current as files arrive
"""

__version__ = "0.1.0"
