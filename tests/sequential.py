"""Plain one-question-at-a-time implementations that the tests compare the jobs with."""

import numpy as np


def sequential_routes(requests, history_vectors, threshold=0.1):
    """requests: list of (seq, cacheable, force, vector or None) in processing order."""
    stored = [np.asarray(v, dtype=np.float64) for v in history_vectors if v is not None]
    out = {}
    for seq, cacheable, force, vec in requests:
        if not cacheable:
            out[seq] = ("bypass", False, 0)
            continue
        n = 0
        if vec is not None:
            v = np.asarray(vec, dtype=np.float64)
            for s in stored:
                if s is not None and ((s - v) ** 2).sum() < threshold:
                    n += 1
        if n == 0:
            route = "miss"
        elif force:
            route = "refresh"
        else:
            route = "hit"
        keep = route in ("miss", "refresh")
        if keep:
            stored.append(None if vec is None else np.asarray(vec, dtype=np.float64))
        out[seq] = (route, keep, n)
    return out
