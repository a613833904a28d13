"""Jobs over student rows: per-value name parsing and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import storage
from tidemark.functions.text import name_parts
from tidemark.sources import files
from tidemark.sources.tables import read_table

STUDENT_SCHEMA = (
    "file_name string, file_time timestamp, line_no int, student_name string, "
    "graduation_year string, major string"
)


def student_name_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Student names parsed by a vectorized per-value function into struct(first, last)."""
    students = read_table(spark, folder, "students")
    parts = name_parts(F.col("student_name"))
    return students.select(
        "file_name", "line_no",
        F.when(F.col("student_name").isNull(), F.lit(None)).otherwise(parts).alias("name"),
    )


NAME_STRUCT_SQL = """
SELECT file_name, line_no,
  CASE WHEN student_name IS NULL THEN NULL ELSE
    {'first': string_split(student_name, 'XX')[1],
     'last': CASE WHEN len(string_split(student_name, 'XX')) > 1
                  THEN string_split(student_name, 'XX')[2] END} END AS name
FROM students
"""


def export_students_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the student rows as multi-file CSV with a header and read them back."""
    path = f"{storage.run_folder(spark, 'students_csv')}/csv"
    students = read_table(spark, folder, "students")
    files.write_csv(students.repartition(4), path)
    return files.read_csv(spark, path, STUDENT_SCHEMA)


# CSV cannot tell an empty string from a missing value, so empty text reads back as null.
STUDENTS_FROM_CSV_SQL = """
SELECT NULLIF(file_name, '') AS file_name, file_time, line_no,
       NULLIF(student_name, '') AS student_name, NULLIF(graduation_year, '') AS graduation_year,
       NULLIF(major, '') AS major
FROM students
"""
