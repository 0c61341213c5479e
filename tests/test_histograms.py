"""Column histograms against exact counts of every value."""

import random
from collections import Counter, defaultdict

import pytest

from caseframe.operators import histograms
from caseframe.plans import jobs
from caseframe.sources.catalog import table_schema

from tests.helpers import duck


def check_column(values: list, found: list[tuple]) -> None:
    """``found``: (value, repeats, upto); ``values``: all values that aren't null."""
    times = Counter(values)
    ends = {value for value, _, _ in found}
    assert len(found) == len(ends) <= 254 and {min(values), max(values)} <= ends
    assert {value for value, n in times.items() if n > 0.01 * len(values)} <= ends
    ordered, upto, between = sorted(times), 0, 0
    exact = {}
    for value in ordered:
        upto += times[value]
        exact[value] = times[value], upto
        between = 0 if value in ends else between + times[value]
        assert between <= 0.01 * len(values)
    assert {value: (repeats, more) for value, repeats, more in found} == {v: exact[v] for v in ends}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_column_of_the_large_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    found = defaultdict(list)
    for row in jobs.column_histograms_job(spark, root).collect():
        found[row.table, row.column].append((row.value, row.repeats, row.upto))
    con, seen = duck(root), 0
    for table in ("case_activity", "assign_trail", "module_balance"):
        for field in table_schema(table).fields:
            kind = field.dataType.simpleString()
            shown = f"strftime(\"{field.name}\", '%Y-%m-%d %H:%M:%S.%f')" if kind == "timestamp_ntz" else f'CAST("{field.name}" AS VARCHAR)'
            rows = con.execute(f'SELECT "{field.name}", {shown} FROM {table} WHERE NULLIF({shown}, \'\') IS NOT NULL').fetchall()
            by_text = {text: value for value, text in rows}
            got = found.pop((table, field.name), [])
            if rows:
                check_column([value for value, _ in rows], [(by_text[text], n, upto) for text, n, upto in got])
                seen += 1
    assert seen > 40 and not found


def test_many_small_sketches_of_a_skewed_column(spark, monkeypatch):
    """Small sketches, merged over three levels, on made-up values of which one fills a third."""
    monkeypatch.setattr(histograms, "MERGED", 3)
    monkeypatch.setattr(histograms, "SKETCH", 5000)
    random.seed(1)
    values = [7 if random.random() < 0.33 else int(random.paretovariate(0.3)) % 10**12 for _ in range(40_000)]
    df = spark.createDataFrame([(v, None) for v in values], "n long, nothing string").repartition(20)
    check_column(values, [(int(r.value), r.repeats, r.upto) for r in histograms.column_histograms(df).collect()])
