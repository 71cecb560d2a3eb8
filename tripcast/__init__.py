"""tripcast: next-city prediction on trip sessions, built on Spark DataFrames.

Sub-packages:

* ``sources``   - typed readers and writers for the booking, list, log and vector tables.
* ``functions`` - column expressions and small helpers shared by the operators.
* ``operators`` - DataFrame-to-DataFrame steps: cleaning, trip features, encoding,
  splits, ranking, blending, metrics, embeddings and models.
* ``streaming`` - Structured Streaming jobs over booking loads.
* ``plans``     - runnable jobs that read a folder of tables and return a result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
