"""carestar: a healthcare warehouse on Spark.

Loads prescription, hospital cost-report, diagnosis-code and patient-bundle
feeds into raw tables, models them as a star schema with versioned
dimensions, and publishes claims, drug-spend, bed-capacity and patient marts
together with data-quality reports. Everything is a DataFrame transformation
on built-in Spark functions; I/O happens only at the edges.
"""

__version__ = "0.1.0"
