"""segmint: purchase profiling and customer segmentation on Apache Spark.

``sources`` reads and writes tables, ``functions`` builds columns,
``operators`` are DataFrame-to-DataFrame steps, ``plans`` are the jobs a
warehouse runs, and ``streaming`` keeps the same measures up to date as
sales lines arrive.
"""
