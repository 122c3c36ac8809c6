"""Blood donation trends, donor retention and feed ingestion on Apache Spark.

``functions``  column expressions
``operators``  analyses implemented as DataFrame transformations
``models``     models fitted to the data
``sources``    declared schemas, readers and crash-safe table storage
``jobs``       batch jobs that persist their output
``streaming``  Structured Streaming jobs
``plans``      every analysis and job as a function of a SparkSession and a data directory
"""

__version__ = "0.1.0"
