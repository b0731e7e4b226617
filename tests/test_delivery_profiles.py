"""The running profile against exact figures over all rows."""

import random
from collections import defaultdict

import numpy as np

from dqforge.plans import delivery_profiles as dp


def _files():
    """Made-up deliveries: skewed, constant and changing columns, one of which is numeric in some files only."""
    rng = random.Random(3)
    for k in range(8):
        rows = [(rng.choice(["", "N/A", "5", str(round(rng.lognormvariate(2, 2), 3))]), 4 if rng.random() < .9 else rng.randrange(9), rng.choice("ab") if k == 2 else i)
                for i in range([3, 4000, 50, 900][k % 4])]
        name = "x.csv" if k < 6 else "y.csv"
        yield f"landing/{k}/s/{name}", "price,steady,mixed\n" + "".join(f"{a},{b},{c}\n" for a, b, c in rows)
    yield "landing/9/s/x.csv", "price,gone\n"
    yield "landing/9/t/x.csv", ""


def test_running_profile_stays_near_exact_figures(spark, tmp_path, monkeypatch):
    files, store, read = list(_files()), f"{tmp_path}/store", []
    opened = dp.open_deliveries
    monkeypatch.setattr(dp, "open_deliveries", lambda df: (read.append({r.path for r in df.select("path").collect()}), opened(df))[1])
    table = lambda some: spark.createDataFrame([(p, bytearray(t.encode())) for p, t in some], "path string, content binary")
    dp.maintain(table(files[:5]), store)
    found = dp.maintain(table(files), store).collect()
    assert read == [{p for p, _ in files[:5]}, {p for p, _ in files[5:]}]
    assert sorted(dp.maintain(table(files), store).collect()) == sorted(found) and len(read) == 2

    exact = defaultdict(lambda: [0, 0, 0, set(), []])
    for path, text in files:
        if text:
            names, *rows = [line.split(",") for line in text.splitlines()]
            for i, name in enumerate(names):
                values = [r[i] for r in rows if r[i] not in ("", "N/A")]
                e = exact[path.split("/")[2], path.split("/")[3][:-4], name]
                e[0], e[1], e[2] = e[0] + 1, e[1] + len(rows), e[2] + len(rows) - len(values)
                e[3] |= set(values)
                e[4] += [float(v) for v in values] if not any(v in "ab" for v in values) else []
    assert {(r.source_folder, r.dataset, r.column_name) for r in found} == set(exact)
    for r in found:
        count, rows, missing, values, numbers = exact[r.source_folder, r.dataset, r.column_name]
        assert (r.files, r.total_rows, r.missing, r.n) == (count, rows, missing, len(numbers))
        assert abs(r.approx_distinct - len(values)) <= 0.05 * len(values) + 1
        if not numbers:
            assert (r.mean, r.q1, r.outliers) == (None, None, None)
            continue
        x, n = np.sort(numbers), len(numbers)
        assert (r.min_value, r.max_value) == (x[0], x[-1]) and np.isclose(r.mean, x.mean())
        for q, p in ((r.q1, .25), (r.median, .5), (r.q3, .75)):
            low, high = np.searchsorted(x, q, "left"), np.searchsorted(x, q, "right")
            assert q in x and low - 0.01 * n - 1 <= p * n <= high + 0.01 * n + 1
        width = r.q3 - r.q1
        assert abs(r.outliers - int(((x < r.q1 - 1.5 * width) | (x > r.q3 + 1.5 * width)).sum())) <= 0.02 * n + 2
