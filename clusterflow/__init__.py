"""clusterflow: clustering of numeric vector tables as distributed Spark jobs.

Sub-packages:

* ``functions`` - column expressions on vectors and strict number parsing;
* ``sources``   - ingest of delivered vector rows, uploaded text files and run requests;
* ``operators`` - positions, assignment, Lloyd k-means, seeding, block tiles, similarity
  matrices, SymNMF and silhouettes;
* ``plans``     - the jobs over whole tables, one function of ``(spark, base_dir)`` each;
* ``streaming`` - the same ingest and assignment kept up to date as rows arrive.
"""

__version__ = "0.1.0"
