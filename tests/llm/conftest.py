from __future__ import annotations

import pytest

#: Texts made up for the tests: null, empty, without letters, very long, repeated.
ODD_TEXTS = [None, "", " \n\t", "...", "one", "one", "two words", "long " * 40_000, "x" * 100_000, "İß 中文 👩‍👧", "Licensed under the Apache License, Version 2.0."]


@pytest.fixture
def odd_docs(spark):
    """Odd documents, one row twice, with columns named like the operators' own."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", i, "label") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, lang string, source string, size long, label string")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.where("false")
