"""skyforge: a PySpark library that takes a raw sky-object catalogue to evaluated
binary classifiers, and annotates tables of images, with every step expressed as
DataFrame / SQL / MLlib / Structured Streaming work that Spark distributes.

Layout:

* ``catalog``   - the catalogue's column roles and the cleaning rules shared by all jobs
* ``sources``   - table readers and writers, model persistence, run logs
* ``functions`` - column expressions and small per-row helpers (PNG codec, detector)
* ``operators`` - composable DataFrame -> DataFrame operators
* ``plans``     - end-to-end jobs over the catalogue, scores, logs and images
* ``streaming`` - continuous versions of the ingest, cleaning and monitoring jobs
"""
