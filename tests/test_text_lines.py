"""The data source for lines of text files."""

from __future__ import annotations

import os
import random

import pytest

from cyclepulse.sources.text_lines import read_text_lines


def _write(folder, files):
    for name, content in files.items():
        with open(os.path.join(folder, name), "wb") as file:
            file.write(content)


@pytest.mark.parametrize("range_bytes,block_bytes", [(64_000_000, 4_000_000), (7, 3), (1, 1), (16, 64)])
def test_every_line_is_read_once_with_its_place(spark, scratch, range_bytes, block_bytes):
    # Made-up lines.
    draw = random.Random(2)
    files = {
        "_hidden.csv": "één\n\n\ntwo".encode(), ".dot.csv": b"x\r\ny\rz\n", "empty.csv": b"", "feed.csv": b"\n", "notes.txt": b"no",
        "one.csv": b"a line that is longer than a range",
        "many.csv": "\n".join("ab" * draw.randint(0, 9) for _ in range(30)).encode(),
    }
    _write(scratch, files)
    rows = read_text_lines(spark, scratch, ".csv", range_bytes=range_bytes, block_bytes=block_bytes).collect()
    expected = []
    for name, content in files.items():
        position = 0
        for line in content.split(b"\n")[: None if content and not content.endswith(b"\n") else -1]:
            if name.endswith(".csv"):
                expected.append((name, position, line.decode()))
            position += len(line) + 1
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_a_folder_without_such_files_has_no_lines(spark, scratch):
    assert read_text_lines(spark, scratch, ".csv").count() == 0
    assert read_text_lines(spark, f"file://{scratch}").count() == 0
