"""clicktally: Spark DataFrame jobs for text corpora and comma-separated click logs.

The package is organised by role:

* ``functions`` - column expressions (line parsing, event times, integer ids, tokens).
* ``sources`` - reading line tables or text folders, writing text reports.
* ``operators`` - DataFrame-in, DataFrame-out building blocks (counts, joins, graphs, sketches).
* ``plans`` - named queries over a folder of tables, and path-to-path batch jobs.
* ``streaming`` - Structured Streaming jobs over the message feed and arriving files.
"""

__version__ = "0.1.0"
