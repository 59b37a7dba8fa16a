"""Whole licence files, with and without their title lines."""

from __future__ import annotations

import re
import textwrap

import pytest

from clusterflow.llm.licences import KNOWN_LICENCES, full_texts, scan_licences


def test_whole_licence_files_are_found(spark):
    mit = next(text for name, text in KNOWN_LICENCES if name == "MIT")
    texts = [*full_texts(), ("MIT", f"MIT License\n\nCopyright (c) 2020 A\n\n{mit}\n"), ("MIT", f"The MIT License (MIT)\n{mit}"), ("MIT", "Released under the MIT License.\n")]
    texts += [("BSD-3-Clause", "BSD 3-Clause License\n\nCopyright (c) 2020, A\n\n" + dict(full_texts())["BSD-3-Clause"]), (None, "MIT License\nand more")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in scan_licences(docs).collect()}
    assert got == {i: name for i, (name, _) in enumerate(texts)}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0"} <= set(got.values())


@pytest.mark.parametrize("width", [40, 60, 100, 10**6])
def test_line_width_does_not_matter(spark, width):
    texts = [("MIT", "Copyright (c) 2020 A\nAll rights reserved.\n\n" + next(text for name, text in KNOWN_LICENCES if name == "MIT")), *full_texts()]
    wrapped = ["\n\n".join(textwrap.fill(part, width, break_long_words=False) for part in re.split(r"\n\s*\n", text)) for _, text in texts]
    docs = spark.createDataFrame(list(enumerate(wrapped)), "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in scan_licences(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [name for name, _ in texts]


def test_notices_in_odd_lines(spark):
    rows = [(1, "Licensed under N. " + "*" * 5000), (1, "Licensed under N. " + "*" * 5000), (2, "x\n(c) 2020\nlicensed under n\n" + "y " * 100_000)]
    known = [("N-1", "Licensed under N.")]
    got = [tuple(r) for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()]
    assert sorted(got) == [(1, "N-1", ["N-1"]), (1, "N-1", ["N-1"]), (2, None, ["N-1"])]
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
