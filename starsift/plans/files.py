"""Queries on the raw JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.clean import audit_files, clean_files
from starsift.jobs.outputs import QUARANTINE
from starsift.jobs.run_all import run_all
from starsift.operators.quality import infer_fields
from starsift.plans.workspace import Workspace
from starsift.sources import json_lines
from starsift.sources.landing import list_landed


def land_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw files unchanged to the landing zone and return their line and byte counts."""
    return list_landed(spark, Workspace(spark, data_dir).land())


def read_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed files into typed rows; malformed lines become all-null rows."""
    return json_lines.read_review_files(spark, Workspace(spark, data_dir).land())


def infer_review_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and data types from the raw files."""
    return infer_fields(Workspace(spark, data_dir).lines())


def audit_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and rejected lines per file, and quarantine the rejected lines."""
    workspace = Workspace(spark, data_dir)
    return audit_files(workspace.lines(), workspace.outputs().table_path(QUARANTINE))


def clean_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the landed files, write the result to a table and return it."""
    workspace = Workspace(spark, data_dir)
    return clean_files(
        spark, workspace.land(), workspace.outputs().table_path("cleaned_files")
    )


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files to all four models and return row counts per output table."""
    workspace = Workspace(spark, data_dir)
    settings = {"ratings": {"rules": workspace.term_rules()}}
    return run_all(
        workspace.lines_by_file(), workspace.new_outputs("all-jobs"), settings=settings
    )
