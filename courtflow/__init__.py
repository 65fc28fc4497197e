"""courtflow: a Spark-native warehouse builder for basketball statistics feeds.

Landed feed tables (teams, standings, schedule, bracket, players, draft, player
movements, player game logs and play-by-play) are turned into typed warehouse
tables, loaded incrementally, repaired and audited.  Every step is a DataFrame
transformation built from Spark's own functions, so it runs unchanged from a
laptop to a large cluster.

Sub-packages:

- ``functions``  column-expression helpers and fixed lookup tables
- ``sources``    feed readers, response decoders, warehouse and JDBC sinks
- ``operators``  table builders, play-by-play parsing, repairs and audits
- ``plans``      runnable jobs that read feeds and compose the operators
- ``streaming``  Structured Streaming loads of plays and lineups
"""

__version__ = "0.1.0"
