"""cabflow: Spark jobs for taxi and ride-hailing trip records.

The package turns raw monthly trip files of four services (yellow and green
taxis, for-hire bases and high-volume ride-hailing) into a clean canonical
trip table, enriches it with holidays, weather and points of interest, and
builds the reports, market-share series, origin-destination graph, rolling
stream statistics, stream clusters and demand models on top of it.

Layout:

* ``functions``  column helpers (time parts, durations, clipping, geometry)
* ``sources``    readers and writers (validated Parquet scans, CSV, sinks)
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  Structured Streaming sources, stateful operators and jobs
* ``plans``      end-to-end jobs over a folder of input tables
"""

__version__ = "0.1.0"
