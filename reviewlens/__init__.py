"""reviewlens: sentiment scoring and review analytics as Spark jobs.

The package is organised by role:

* ``sources``   -- table readers with declared schemas, CSV import/export,
                   validation of the raw review export, word-table cleaning.
* ``functions`` -- column expressions (parsing, white space, tokens, hashing).
* ``operators`` -- DataFrame -> DataFrame building blocks (the rule-based
                   sentiment scorer, token pipelines, histograms, regression,
                   profiling, sketches).
* ``plans``     -- the named analytics queries, each ``(spark, data_dir)``.
* ``streaming`` -- Structured Streaming jobs over the line feed.
"""
