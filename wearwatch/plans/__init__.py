"""End-to-end jobs. Each takes a Spark session and the input table directory and returns its result.

Optional directory arguments set where a job persists its output. Without them it writes to scratch
space that lasts for the lifetime of the Spark application.
"""
