"""Jobs: functions that take a SparkSession and an input directory and return a DataFrame.

Jobs that write data also accept an `output` directory, which defaults to a new directory in the shared scratch
space. Where a result can be expressed in SQL, an independent reference query is kept alongside the job.
"""
