"""Uploaded headerless comma-separated files → ordered numeric points.

``point_files`` lists the uploads and ``point_lines`` holds their raw lines, stored in no
particular order. A line is parsed once into cells; every file-level verdict (blank lines,
bad cells, ragged widths, emptiness) is then an aggregation keyed by file with map-side
partial aggregation, so a very large file never sends its lines to one task.

Two kinds of upload exist:

* ``points`` files hold coordinates only; point ``id`` is the 0-based index of a non-blank
  line in ``line_no`` order;
* ``keys_left`` / ``keys_right`` files come in pairs (``partner_file_id``). Their first cell
  is an integral key, written as a float; the pair is joined on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import finite_number, whole_number
from ..functions.vectors import fmt4_line
from ..operators.positions import with_positions
from ..runtime import materialize, save

POINTS = "points"
KEYS_LEFT = "keys_left"
KEYS_RIGHT = "keys_right"


def parse_lines(point_files: DataFrame, point_lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``(file_id, kind, line_no, blank, width, values, bad)``.

    A line is blank when it is empty after dropping one trailing carriage return and
    surrounding spaces. Other lines are split on commas; ``values`` holds each cell parsed as
    a finite decimal number (null for a bad cell). ``bad`` is true when a cell is not a finite
    number or, in a keyed file, when the key cell is not a whole number. Blank lines have
    null ``width``, ``values`` and ``bad``.
    """
    kinds = point_files.select("file_id", "kind")
    body = F.regexp_replace(F.col("text"), r"\r\z", "")
    blank = F.trim(body) == F.lit("")
    cells = F.split(body, ",", -1)
    values = F.transform(cells, finite_number)
    bad_cell = F.exists(values, lambda v: v.isNull())
    bad_key = (F.col("kind") != F.lit(POINTS)) & ~whole_number(F.element_at(values, 1))
    return (
        point_lines.select("file_id", "line_no", "text")
        .join(kinds, "file_id")
        .withColumn("blank", blank)
        .select(
            "file_id",
            "kind",
            "line_no",
            "blank",
            F.when(~F.col("blank"), F.size(cells)).alias("width"),
            F.when(~F.col("blank"), values).alias("values"),
            F.when(~F.col("blank"), bad_cell | F.coalesce(bad_key, F.lit(True))).alias("bad"),
        )
    )


def file_verdicts(point_files: DataFrame, point_lines: DataFrame) -> DataFrame:
    """One row per uploaded file: counts, width, ``status`` and ``first_bad_line``.

    status is ``ok``, ``empty`` (no non-blank line), ``bad_cell`` or ``ragged`` (a width other
    than the first non-blank line's). ``first_bad_line`` is the smallest line_no that is bad
    or ragged; when that line is both, the status is ``bad_cell``.

    Lines are first reduced per ``(file, width)``, which combines map-side; the second step
    works on a handful of rows per file.
    """
    lines = parse_lines(point_files, point_lines)
    per_width = lines.groupBy("file_id", "width").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.min("line_no").alias("_first_line"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("_first_bad"),
    )
    per_file = per_width.groupBy("file_id").agg(
        F.sum("_lines").alias("n_lines"),
        F.sum(F.when(F.col("width").isNull(), F.col("_lines"))).alias("n_blank"),
        F.min_by("width", F.when(F.col("width").isNotNull(), F.col("_first_line"))).alias("_w"),
        F.min("_first_bad").alias("_first_bad"),
        F.collect_list(F.when(F.col("width").isNotNull(), F.struct("width", "_first_line"))).alias("_widths"),
    )
    first_ragged = F.array_min(
        F.transform(
            F.filter("_widths", lambda s: s["width"] != F.col("_w")),
            lambda s: s["_first_line"],
        )
    )
    judged = per_file.withColumn("_first_ragged", first_ragged)
    first_bad_line = F.least("_first_bad", "_first_ragged")
    status = (
        F.when(F.col("_w").isNull(), F.lit("empty"))
        .when(F.col("_first_bad").isNotNull() & (F.col("_first_bad") == first_bad_line), F.lit("bad_cell"))
        .when(F.col("_first_ragged").isNotNull(), F.lit("ragged"))
        .otherwise(F.lit("ok"))
    )
    return point_files.select("file_id", "kind").join(judged, "file_id", "left").select(
        "file_id",
        "kind",
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("n_blank", F.lit(0)).cast("long").alias("n_blank"),
        (F.coalesce("n_lines", F.lit(0)) - F.coalesce("n_blank", F.lit(0))).cast("long").alias("n_points"),
        F.col("_w").cast("int").alias("width"),
        F.coalesce(status, F.lit("empty")).alias("status"),
        first_bad_line.cast("long").alias("first_bad_line"),
    )


def _accepted_lines(
    point_files: DataFrame, point_lines: DataFrame, kinds: list[str], verdicts: DataFrame | None = None
) -> DataFrame:
    verdicts = verdicts if verdicts is not None else file_verdicts(point_files, point_lines)
    ok = verdicts.filter(
        (F.col("status") == F.lit("ok")) & F.col("kind").isin(*kinds)
    ).select("file_id")
    return parse_lines(point_files, point_lines).filter(~F.col("blank")).join(ok, "file_id", "left_semi")


def file_points(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Points of every accepted ``points`` file: ``(file_id, id, features)``.

    ``id`` is the 0-based index of the line among the file's non-blank lines in line_no
    order, computed without a per-file window (see ``with_positions``).
    """
    lines = _accepted_lines(point_files, point_lines, [POINTS], verdicts).select(
        "file_id", "line_no", F.col("values").alias("features")
    )
    return with_positions(lines, ["file_id"], "line_no", "id").select("file_id", "id", "features")


def rejected_files(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Files that yield no points, with the first bad line_no and the reason."""
    verdicts = verdicts if verdicts is not None else file_verdicts(point_files, point_lines)
    return verdicts.filter(F.col("status") != F.lit("ok")).select(
        "file_id", "kind", "first_bad_line", F.col("status").alias("reason")
    )


def write_file_points(point_files: DataFrame, point_lines: DataFrame, out_dir: str, verdicts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Write ``points`` (accepted files) and ``rejected`` tables under ``out_dir``.

    Both are rebuilt from the whole input, so a rerun leaves the same tables.
    """
    points = save(file_points(point_files, point_lines, verdicts), os.path.join(out_dir, "points"))
    return points, save(rejected_files(point_files, point_lines, verdicts), os.path.join(out_dir, "rejected"))


# ------------------------------------------------------------------------ keyed pairs


def keyed_pairs(point_files: DataFrame) -> DataFrame:
    """``(left_file_id, right_file_id)`` for every ``keys_left`` file."""
    return point_files.filter(F.col("kind") == F.lit(KEYS_LEFT)).select(
        F.col("file_id").alias("left_file_id"), F.col("partner_file_id").alias("right_file_id")
    )


def pair_status(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Every pair ``(left_file_id, right_file_id, reason, first_bad_line)``; reason is null for an accepted pair.

    The reason names the half at fault, and the line is one of that half.
    """
    verdicts = verdicts if verdicts is not None else file_verdicts(point_files, point_lines)
    left = verdicts.select(F.col("file_id").alias("left_file_id"), F.col("status").alias("_ls"), F.col("first_bad_line").alias("_ll"))
    right = verdicts.select(
        F.col("file_id").alias("right_file_id"), F.col("status").alias("_rs"), F.col("kind").alias("_rk"), F.col("first_bad_line").alias("_rl")
    )
    reason = (
        F.when(F.col("_rs").isNull() | (F.col("_rk") != F.lit(KEYS_RIGHT)), F.lit("missing_partner"))
        .when(F.col("_ls") != F.lit("ok"), F.concat(F.lit("left_"), F.col("_ls")))
        .when(F.col("_rs") != F.lit("ok"), F.concat(F.lit("right_"), F.col("_rs")))
    )
    at_fault = F.when(F.col("_ls") != F.lit("ok"), F.col("_ll")).otherwise(F.col("_rl"))
    return (
        keyed_pairs(point_files)
        .join(left, "left_file_id", "left")
        .join(right, "right_file_id", "left")
        .select("left_file_id", "right_file_id", reason.alias("reason"), at_fault.alias("first_bad_line"))
    )


def rejected_pairs(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Pairs that yield no points, with the reason."""
    return pair_status(point_files, point_lines, verdicts).filter(F.col("reason").isNotNull())


def _keyed_rows(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Non-blank lines of accepted keyed files as ``(file_id, line_no, key, features)``."""
    lines = _accepted_lines(point_files, point_lines, [KEYS_LEFT, KEYS_RIGHT], verdicts)
    return lines.select(
        "file_id",
        "line_no",
        F.element_at("values", 1).cast("long").alias("key"),
        F.slice("values", 2, F.size("values") - 1).alias("features"),
    )


def _last_per_key(rows: DataFrame) -> DataFrame:
    """The last line (by line_no) of every key of a file, with how many lines carried it."""
    return rows.groupBy("file_id", "key").agg(
        F.max_by("features", "line_no").alias("features"), F.count(F.lit(1)).alias("lines")
    )


def _matched_sides(
    point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    verdicts = verdicts if verdicts is not None else file_verdicts(point_files, point_lines)
    ok_pairs = pair_status(point_files, point_lines, verdicts).filter(F.col("reason").isNull()).select(
        "left_file_id", "right_file_id"
    )
    per_key = _last_per_key(_keyed_rows(point_files, point_lines, verdicts))
    left = per_key.join(ok_pairs, per_key.file_id == ok_pairs.left_file_id).select(
        "left_file_id", "right_file_id", "key", F.col("features").alias("lf"), F.col("lines").alias("ll")
    )
    right = per_key.join(ok_pairs, per_key.file_id == ok_pairs.right_file_id).select(
        "left_file_id", "right_file_id", "key", F.col("features").alias("rf"), F.col("lines").alias("rl")
    )
    return left, right


def keyed_points(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """One point per key present in both files of an accepted pair.

    ``(left_file_id, key, position, features)``: a repeated key keeps its last line in each
    file, features are the left columns then the right ones, and ``position`` is the key's
    0-based rank among the pair's kept keys.
    """
    left, right = _matched_sides(point_files, point_lines, verdicts)
    joined = left.join(right, ["left_file_id", "right_file_id", "key"]).select(
        "left_file_id", "key", F.concat("lf", "rf").alias("features")
    )
    return with_positions(joined, ["left_file_id"], "key").select("left_file_id", "key", "position", "features")


def keyed_pair_report(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame | None = None) -> DataFrame:
    """Kept, repeated, unmatched and matched key counts of every accepted pair."""
    left, right = _matched_sides(point_files, point_lines, verdicts)
    keys = ["left_file_id", "right_file_id", "key"]
    both = left.join(right, keys, "full_outer")
    return both.groupBy("left_file_id", "right_file_id").agg(
        F.count("lf").alias("left_keys"),
        F.count("rf").alias("right_keys"),
        F.coalesce(F.sum(F.col("ll") - 1), F.lit(0)).alias("left_repeats"),
        F.coalesce(F.sum(F.col("rl") - 1), F.lit(0)).alias("right_repeats"),
        F.count_if(F.col("lf").isNotNull() & F.col("rf").isNotNull()).alias("matched"),
        F.count_if(F.col("rf").isNull()).alias("left_only"),
        F.count_if(F.col("lf").isNull()).alias("right_only"),
    ).select(
        "left_file_id",
        "right_file_id",
        *[
            F.col(c).cast("long").alias(c)
            for c in ["left_keys", "right_keys", "left_repeats", "right_repeats", "matched", "left_only", "right_only"]
        ],
    )


# ------------------------------------------------------------------------------ text


def points_to_text(points: DataFrame, group_col: str = "file_id") -> DataFrame:
    """``(<group>, id, line)``: each point as comma-joined values with exactly four decimals."""
    return points.select(group_col, "id", fmt4_line(F.col("features")).alias("line"))


def write_text(lines: DataFrame, out_dir: str, group_col: str = "file_id", order_col: str = "id", mode: str = "errorifexists") -> None:
    """Write the ``line`` column as one UTF-8 text file per group, below ``<out_dir>/<group_col>=<group>``.

    Each file is written by one task from rows sorted by ``order_col``, which are spilled if they are many.
    """
    (
        lines.repartition(group_col)
        .sortWithinPartitions(group_col, order_col)
        .select(group_col, "line")
        .write.mode(mode)
        .partitionBy(group_col)
        .text(out_dir, lineSep="\n")
    )


def read_text(spark: SparkSession, folder: str, group_col: str = "file_id") -> DataFrame:
    """``(<group>, line_no, text)`` of text files stored as ``write_text`` does; only a line feed ends a line.

    Large files are read in many splits at once. A split knows its file and where in it it starts, and its lines
    come in order, so counting the lines of each split is enough to number those of a whole file. If a group has
    several files, they follow each other by name.
    """
    place = [F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start")]
    row = F.monotonically_increasing_id().alias("_row")
    lines = materialize(spark.read.text(folder, lineSep="\n").select(F.col(group_col).cast("long"), *place, row, F.col("value").alias("text")))
    split = [group_col, "_path", "_start"]
    splits = lines.groupBy(*split).agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    before = Window.partitionBy(group_col).orderBy("_path", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).drop("_lines")
    line_no = F.col("_row") - F.col("_first") + F.col("_before") + 1
    return lines.join(offsets, split).select(group_col, line_no.alias("line_no"), "text")


def upload_points(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(file_id, id, key, features)`` of all accepted uploads; a keyed pair has the id of its left file."""
    plain = file_points(point_files, point_lines, verdicts).select("file_id", "id", F.lit(None).cast("long").alias("key"), "features")
    keyed = keyed_points(point_files, point_lines, verdicts)
    return plain.unionByName(keyed.select(F.col("left_file_id").alias("file_id"), F.col("position").alias("id"), "key", "features"))


def rejected_uploads(point_files: DataFrame, point_lines: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(file_id, reason, line_no)`` of every rejected file or pair, with the line at fault if there is one."""
    plain = rejected_files(point_files, point_lines, verdicts).filter(F.col("kind") == POINTS)
    pairs = rejected_pairs(point_files, point_lines, verdicts)
    return plain.select("file_id", "reason", F.col("first_bad_line").alias("line_no")).unionByName(
        pairs.select(F.col("left_file_id").alias("file_id"), "reason", F.col("first_bad_line").alias("line_no"))
    )
