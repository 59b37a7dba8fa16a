"""Jobs over uploaded point files and the run requests made against them.

Each function takes ``(spark, base_dir)`` where ``base_dir`` holds ``point_files``,
``point_lines`` and ``run_requests`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import materialize, new_work_dir, table
from ..sources import point_files as pf
from ..sources import run_requests as rr


class Uploads:
    """Uploaded files with the requests made on them; what is derived from the files is computed once."""

    def __init__(self, files: DataFrame, lines: DataFrame, requests: DataFrame) -> None:
        self.files, self.lines, self.requests = files, lines, requests

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> Uploads:
        """The tables ``point_files``, ``point_lines`` and ``run_requests``."""
        return cls(*(table(spark, base_dir, name) for name in ("point_files", "point_lines", "run_requests")))

    @classmethod
    def read_checked(cls, spark: SparkSession, base_dir: str) -> Uploads:
        """The tables ``study_files``, ``study_lines`` and ``study_runs``, whose files were checked by their owners."""
        return cls(*(table(spark, base_dir, name) for name in ("study_files", "study_lines", "study_runs")))

    def asked(self, requests: DataFrame) -> Uploads:
        """The same files, parsed already, with other requests."""
        other = Uploads(self.files, self.lines, requests)
        for name in ("verdicts", "points", "keyed", "sizes"):
            other.__dict__[name] = getattr(self, name)
        return other

    @cached_property
    def verdicts(self) -> DataFrame:
        return materialize(pf.file_verdicts(self.files, self.lines))

    @cached_property
    def points(self) -> DataFrame:
        """``(file_id, id, features)`` of every accepted points file."""
        return materialize(pf.file_points(self.files, self.lines, self.verdicts))

    @cached_property
    def keyed(self) -> DataFrame:
        """``(left_file_id, key, position, features)`` of every accepted keyed pair."""
        return materialize(pf.keyed_points(self.files, self.lines, self.verdicts))

    @cached_property
    def sizes(self) -> DataFrame:
        """Number of points of every usable input."""
        return materialize(rr.input_sizes(self.files, self.verdicts, self.keyed, pf.pair_status(self.files, self.lines, self.verdicts)))

    @cached_property
    def validated(self) -> DataFrame:
        """Every request with its verdict and resolved parameters."""
        return materialize(rr.validate_runs(self.requests, self.files, self.lines, self.sizes))

    def runs(self, goals: list[str]) -> DataFrame:
        """Valid requests of the goals: ``(run_id, goal, file_id, second_file_id, k, max_iter, eps, n)``."""
        return self.validated.filter((F.col("status") == rr.OK) & F.col("goal").isin(*goals)).drop("status", "failed_check")


def points_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered numeric points of every points file that parses whole; the other files are listed beside them."""
    uploads = Uploads.read(spark, base_dir)
    return pf.write_file_points(uploads.files, uploads.lines, new_work_dir(spark, "file-points"), uploads.verdicts)[0]


def points_file_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts, width, status and first bad line of every uploaded file."""
    uploads = Uploads.read(spark, base_dir)
    return pf.file_verdicts(uploads.files, uploads.lines)


def keyed_pair_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One point per key of each accepted keyed pair, left columns then right, in key order."""
    return Uploads.read(spark, base_dir).keyed


def keyed_pair_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept, repeated, unmatched and matched key counts per accepted keyed pair."""
    uploads = Uploads.read(spark, base_dir)
    return pf.keyed_pair_report(uploads.files, uploads.lines, uploads.verdicts)


def points_to_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accepted points file as headerless four-decimal text lines, also written as one text file each."""
    lines = materialize(pf.points_to_text(Uploads.read(spark, base_dir).points))
    pf.write_text(lines, new_work_dir(spark, "text"))
    return lines


def run_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every run request may run, or the one-line error it ends with."""
    return Uploads.read(spark, base_dir).validated.select("run_id", "status", "k", "max_iter", "eps", "n")


def text_file_points(spark: SparkSession, point_files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Points of uploaded text files, and why the others were rejected.

    ``folder`` holds the files as ``point_files.write_text`` stores them; ``point_files`` tells their kinds and pairs.
    """
    lines = pf.read_text(spark, folder)
    judged = materialize(pf.file_verdicts(point_files, lines))
    return pf.upload_points(point_files, lines, judged), pf.rejected_uploads(point_files, lines, judged)
