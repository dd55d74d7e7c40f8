"""Loan lists handed over as CSV files with local number formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchantlens.functions.ids import canonical_root
from merchantlens.functions.text import locale_number
from merchantlens.session import materialize
from merchantlens.sources import Lake
from merchantlens.sources.files import read_csv

LOAN_FIELDS = "root_document_number string, reference_date date, credit string, term_months int, implicit_rate string"
SEPARATOR = ";"


def load_loan_file(lake: Lake, path: str) -> DataFrame:
    """Loans of a CSV file: one row per line, ``loaded`` if the line has all its fields.

    Fields are separated by semicolons; amounts look like ``1.234.567,5``, rates like ``5,05%``, and nulls are empty.
    Roots get their leading zeros back.  Whole lines become the table ``loan_file_loans``; broken ones go to
    ``loan_file_quarantine`` with their text and what they hold; ``loan_file_counts`` counts both.
    """
    lines = read_csv(lake.spark, path, LOAN_FIELDS, null_value="", broken="line", sep=SEPARATOR, header="false")

    rows = materialize(lines.select(
        canonical_root("root_document_number").alias("root"), F.col("reference_date").alias("month"), locale_number("credit").alias("credit"),
        "term_months", locale_number("implicit_rate").alias("implicit_rate"), F.col("line").isNull().alias("loaded"), "line"), "loan-file")
    lake.publish("loan_file_loans", rows.where("loaded").drop("loaded", "line"))
    lake.publish("loan_file_quarantine", rows.where("not loaded").drop("loaded"))
    lake.publish("loan_file_counts", rows.groupBy("loaded").agg(F.count("*").alias("n_lines")))
    return rows.drop("line")
