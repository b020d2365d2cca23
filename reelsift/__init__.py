"""reelsift: sentiment classification and corpus analytics for review text on Spark.

The package is organised by the role a piece of code plays in a Spark job:

- ``functions``  Column -> Column text expressions (cleaning presets, tokenizers,
  term extraction, the Porter stemmer). They stay inside the JVM.
- ``operators``  DataFrame -> DataFrame building blocks (profiling, dedup,
  sampling, vectorizers, linear models, metrics, sketches, near duplicates).
- ``sources``    declared-schema readers and writers (tables, CSV, model store).
- ``plans``      end-to-end jobs over the review tables (training, scoring,
  evaluation, monitoring, corpus reports).
- ``streaming``  Structured Streaming jobs over the incoming review feed.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
