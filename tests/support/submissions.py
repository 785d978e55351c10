"""Helpers for parsing submission CSV files in tests."""

import csv
import io

from tests.support.records import CLASS_NAMES
from tests.support.tables import read_part_files

HEADER = ["image", *CLASS_NAMES]


def read_submission_rows(folder, expected_header=HEADER) -> list[list[str]]:
    """Return the sorted data rows of all CSV part files in a folder, checking each file's header."""
    rows = []
    for text in read_part_files(folder):
        header, *data_rows = csv.reader(io.StringIO(text))
        assert header == expected_header
        rows += data_rows
    return sorted(rows)


def csv_row(image: str, probabilities) -> list[str]:
    return [image, *(f"{value:.10e}" for value in probabilities)]
