"""Small sequential models of the graph algorithms, used only as test oracles.

They follow the definitions directly, one vertex at a time, on Python
collections; the Spark operators must agree with them.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction


def adjacency(arcs):
    adj = defaultdict(set)
    for s, d in arcs:
        adj[s].add(d)
    return adj


def grow_clique(adj, a, b):
    cands = sorted(x for x in (adj[a] & adj[b]) if x not in (a, b))
    members = [a, b]
    chosen = []
    while cands:
        c = cands.pop(0)
        chosen.append(c)
        cands = [x for x in cands if x in adj[c]]
    return sorted(members + chosen)


def rough_cores(arcs, min_degree=3):
    adj = adjacency(arcs)
    deg = {v: len(n) for v, n in adj.items()}
    order = sorted((v for v in adj if deg[v] >= min_degree), key=lambda v: (-deg[v], v))
    is_cand = set(order)
    claimed = set()
    cores = {}
    for a in order:
        if a in claimed:
            continue
        options = [b for b in adj[a] if b != a and b in is_cand and b not in claimed]
        if not options:
            continue
        b = min(options, key=lambda v: (-deg[v], v))
        members = grow_clique(adj, a, b)
        claimed.update(members)
        cores[b] = members
    return cores


def seed_labels(vertices, cores):
    member_of = defaultdict(list)
    for cid, members in cores.items():
        for m in set(members):
            member_of[m].append(cid)
    out = {}
    for v in vertices:
        labels = member_of.get(v)
        if labels:
            out[v] = {c: Fraction(1, len(labels)) for c in labels}
        else:
            out[v] = {v: Fraction(1)}
    return out


def balance(sums, threshold=Fraction(3, 4)):
    top = max(sums.values())
    kept = {k: w for k, w in sums.items() if w / top >= threshold}
    total = sum(kept.values())
    return {k: w / total for k, w in kept.items()}


def propagate(arcs, state):
    received = defaultdict(lambda: defaultdict(Fraction))
    for s, d in arcs:
        for label, w in state.get(s, {}).items():
            received[d][label] += w
    return {v: balance(dict(sums)) for v, sums in received.items()}


def label_sizes(state):
    sizes = defaultdict(int)
    for labels in state.values():
        for label in labels:
            sizes[label] += 1
    return dict(sizes)


def detect(arcs, seeds, max_iter=100):
    state = seeds
    prev = label_sizes(state)
    m = prev
    for t in range(1, max_iter + 1):
        state = propagate(arcs, state)
        sizes = label_sizes(state)
        if len(sizes) != len(prev):
            m = sizes
        else:
            n = {k: min(sizes[k], prev[k]) for k in sizes if k in prev}
            if n == m:
                return state, t, True
            m = n
        prev = sizes
    return state, max_iter, False


def hits(edges, vertices, rounds, norm="max", start=None):
    import math

    auth = {v: 1.0 for v in vertices}
    hub = dict(start or auth)

    def scale(raw):
        vals = list(raw.values())
        if norm == "max":
            n = max(vals) if vals else 0.0
        elif norm == "sum_sqrt":
            n = sum(math.sqrt(x) for x in vals)
        else:
            n = math.sqrt(sum(x * x for x in vals))
        return {k: (x / n if n else 0.0) for k, x in raw.items()}

    for _ in range(rounds):
        raw = defaultdict(float)
        for s, d in edges:
            if s in hub:
                raw[d] += hub[s]
        a = scale(raw)
        auth = {v: a.get(v, 0.0) for v in auth}
        raw = defaultdict(float)
        for s, d in edges:
            if d in auth:
                raw[s] += auth[d]
        h = scale(raw)
        hub = {v: h.get(v, 0.0) for v in hub}
    return auth, hub
