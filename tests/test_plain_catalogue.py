"""Every catalogue job against the same table worked out row by row in plain Python,
on the smallest scale and on the copy with NULLs, repeats and odd keys."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pytest
from compare import normal, spark_rows
from plain_catalogue import PlainCatalogue

from pawprint import jobs
from pawprint.plans.history import COMPLETENESS_FIELDS

JOBS = [name for name in vars(PlainCatalogue) if name[0] != "_" and hasattr(jobs, name)] + ["field_completeness"]
plain_catalogue = lru_cache(PlainCatalogue)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_equals_plain_python(spark, data_dir, scale, name):
    source = f"{data_dir}/{scale}"
    plain = plain_catalogue(source)
    expected = plain.completeness(COMPLETENESS_FIELDS) if name == "field_completeness" else getattr(plain, name)
    found = getattr(jobs, name)(spark, source)
    assert all(row.keys() == set(found.columns) for row in expected)
    wanted, rows = Counter(tuple(normal(row[c]) for c in found.columns) for row in expected), spark_rows(found)
    assert rows == wanted, f"missing {list((wanted - rows).items())[:3]}; extra {list((rows - wanted).items())[:3]}"
