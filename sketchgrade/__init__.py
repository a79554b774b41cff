"""sketchgrade: score students' science-model diagrams at scale with Spark.

The library reads an app's save logs and a rater export, picks each
student's latest work, derives categorical, ordinal and spatial features,
scores them with declarative rubrics and boosted decision trees, and
reports how well each scorer agrees with the human graders.

Layout:

* ``sources``   - table readers, the rater-export parser, CSV/JSON readers.
* ``functions`` - Column expressions: time parsing, token handling, keys.
* ``operators`` - reusable DataFrame operators (latest work, geometry,
  rubrics, evaluation, exact split, boosting, profiles).
* ``plans``     - end-to-end jobs, one function per query, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the canvas jobs.
"""

__version__ = "0.1.0"
