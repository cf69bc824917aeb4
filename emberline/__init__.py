"""Spatio-temporal analytics on fire detections, built on Spark DataFrames.

The package cleans raw detection records, tags each point with the county
outlines that contain it through a grid-indexed spatial join, and builds the
reports, feature tables and regression models that use those tagged
detections. Everything is expressed with the DataFrame, SQL, MLlib,
Structured Streaming and Python Data Source APIs, so Spark plans, partitions
and shuffles the work.

Sub-packages:

* ``functions`` - Column builders: text-to-number and date parsing, and the
  exact point-versus-edge geometry used by containment.
* ``operators`` - DataFrame-to-DataFrame building blocks: the spatial join,
  validation flags, relational helpers, time series, sketches, clustering and
  model fitting.
* ``sources`` - table readers, delimited-file parsing, the shapefile data
  source and the sinks.
* ``plans`` - the jobs: each reads named tables from a folder, runs, writes
  its outputs where the job calls for it, and returns its result.
* ``streaming`` - the incremental versions of the jobs on Structured
  Streaming.
"""

__version__ = "0.1.0"
