"""ledgerflow: batch and streaming jobs over retail-banking tables, on Apache Spark.

Typed scans bind stored tables to declared schemas; operators recode values,
enforce references and look up dimensions; plans compose them into cleaned
transactions, district reports, activity figures and data-quality reports;
streaming jobs keep the cleaned table and the loan report current as data
arrives.
"""

__version__ = "0.1.0"
