"""Plain-Python, row-by-row statements of the ordered feed rules.

They walk each file's rows in order, keeping the state the rules describe,
and serve as brute-force checks of the Spark operators.
"""

import re

INT = re.compile(r"^ *[+-]?[0-9]+ *$")


def to_int(v, bits=32):
    if v is None or not INT.match(v):
        return None
    n = int(v.strip())
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def by_file(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_seq"], []).append(r)
    for seq in sorted(files):
        yield seq, sorted(files[seq], key=lambda r: r["row_idx"])


def runs(rows, keys):
    """(file_seq, run_no, [rows]) for maximal stretches sharing the key text."""
    for seq, file_rows in by_file(rows):
        run_no, current, prev_key = 0, [], object()
        for r in file_rows:
            key = tuple(r[k] for k in keys)
            if key != prev_key:
                if current:
                    yield seq, run_no, current
                run_no, current = run_no + 1, []
            current.append(r)
            prev_key = key
        if current:
            yield seq, run_no, current


RUNNER_KEYS = ["gamePk", "atBatIndex", "playIndex", "runnerid"]


def running_scores(rows):
    """Score and lead before each linescores row, restarting per file and game run."""
    out = {}
    for seq, run_no, run in runs(rows, ["gamePk"]):
        totals = {0: 0, 1: 0}
        for r in run:
            half, runs_ = to_int(r["half"]), to_int(r["runs"])
            if half in (0, 1):
                out[(seq, r["row_idx"])] = (totals[half], totals[half] - totals[1 - half])
                totals[half] += runs_ or 0
            else:
                out[(seq, r["row_idx"])] = (None, None)
    return out
