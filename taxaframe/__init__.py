"""taxaframe: microbiome abundance tables as Spark DataFrame jobs.

The package turns marker-gene search hits and read counts into per-sample
taxon profiles, checks how much of each sample a catalog of metabolic models
covers, prepares per-sample communities for an outside growth simulator, and
merges and summarises that simulator's per-sample results.

Layout:

* ``sources``   -- table readers and writers, genome files, FASTA, result archives
* ``functions`` -- Column expressions shared by the operators
* ``operators`` -- composable ``DataFrame -> DataFrame`` steps
* ``plans``     -- whole jobs and named queries over a folder of tables
* ``streaming`` -- incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
