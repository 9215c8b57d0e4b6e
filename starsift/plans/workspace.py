"""Inputs and output directories for the named queries.

Named queries take no output path. They write tables and models to the application's subdirectory
of the shared directory, so later queries on the same input can reuse them.
"""

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.clean import clean_and_write_reviews
from starsift.jobs.outputs import CLEANED, OutputRoot
from starsift.operators.cleaning import clean_reviews, filter_valid_reviews
from starsift.operators.terms import TermRules
from starsift.runtime import application_folder, scratch_folder, ensure_min_partitions
from starsift.sources.dataset import Dataset
from starsift.sources.files import FileSystem
from starsift.sources.landing import land_lines


class Workspace(Dataset):
    """A dataset with the derived DataFrames and output locations used by the named queries."""

    def usable(self) -> DataFrame:
        """Return cleaned reviews without ``review_length``, avoiding a scan to compute its cap."""
        return filter_valid_reviews(self.reviews())

    def cleaned(self) -> DataFrame:
        return clean_reviews(self.reviews())

    def documents(self, *columns: str) -> DataFrame:
        """Select text and ``columns`` from valid reviews, with enough partitions for tokenising."""
        return ensure_min_partitions(self.usable().select(*columns, "text"))

    def term_rules(self) -> TermRules:
        return TermRules(stop_words=tuple(self.stop_words()))

    def lines_by_file(self) -> DataFrame:
        """Rebalance raw lines by file name to limit part files while splitting large files."""
        return self.lines().hint("rebalance", "file_name")

    def land(self) -> str:
        """Write the raw lines to a new landing directory and return its path."""
        landing_dir = scratch_folder(self.spark, "landing")
        land_lines(self.lines_by_file(), landing_dir)
        return landing_dir

    def new_outputs(self, label: str) -> OutputRoot:
        """Create an empty, isolated output root for a query that builds on its own outputs."""
        return OutputRoot(self.spark, scratch_folder(self.spark, label))

    def outputs(self) -> OutputRoot:
        """Return the shared output root, keyed by a fingerprint of the reviews and stop words."""
        paths = [self.path("reviews"), self.path("stop_words")]
        signatures = [FileSystem(self.spark, path).stamp(path) for path in paths]
        fingerprint = hashlib.sha256(" ".join(paths + signatures).encode()).hexdigest()[
            :16
        ]
        return OutputRoot(
            self.spark, f"{application_folder(self.spark)}/outputs-{fingerprint}"
        )

    def outputs_with_cleaned(self) -> OutputRoot:
        """Return the shared output root, first writing the cleaned table if it is missing."""
        root = self.outputs()
        if not root.has_table(CLEANED):
            clean_and_write_reviews(self.reviews(), root.table_path(CLEANED))
        return root

    def outputs_with(
        self, name: str, job: Callable[[SparkSession, str], object]
    ) -> OutputRoot:
        """Return the shared output root, running ``job`` if table or model ``name`` is missing."""
        root = self.outputs()
        if root.report(name) is None or not root.has_table(name):
            job(self.spark, self.folder)
        return root
