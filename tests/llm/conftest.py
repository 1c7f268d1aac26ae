"""Small tables with odd rows for the operators on text corpora."""

from __future__ import annotations

import pytest

#: Column names that the operators use themselves.
CLASHING = "a string, document string, text_key string, size string, copies string, n string, statistics string, spans string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, a long text, repeated rows, repeated ids, and extra columns with clashing names."""
    words = " ".join(f"word{i % 97} und{i % 89}" for i in range(120))
    rows = [
        (1, words, "en", "s1", 1),
        (1, words, "en", "s1", 1),
        (2, words + " more", "en", None, 1),
        (3, None, None, "s1", None),
        (4, "", "en", "s2", 0),
        (5, " \n\t ", "en", "s2", 4),
        (None, "no id here", None, None, 10),
        (None, "no id here", None, None, 10),
        (6, "x" * 300_000, "de", "s2", 300_000),
        (7, "write to ana@example.com or +49 30 1234567 now", "de", "s1", 46),
        (7, "another text of the same id", "de", "s1", 27),
        (8, "é\U0001f600 漢字 \u0000 \x7f", "xx", "s3", 8),
    ]
    schema = f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}"
    return spark.createDataFrame([(*row, *["extra"] * 8) for row in rows], schema)
