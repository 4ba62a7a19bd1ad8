"""Queries that plan and run syncs from an extract. Output is written to a new directory in the shared folder."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from timepoint.session import scratch_folder
from timepoint.sources.extract import Extract
from timepoint.sync import jobs, serving
