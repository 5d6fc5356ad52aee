"""Plain single-machine versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def near_groups(docs, words_each, percent):
    """(id, n_shingles, component) by comparing all pairs."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in docs:
        w = words((text or "").translate(lower))
        sets[i] = {tuple(w[j:j + words_each]) for j in range(max(1, len(w) - words_each + 1))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small and 100 * small >= percent * large:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (small + large - shared):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def exact_groups(docs):
    """id -> (kept id, group size, digest)."""
    groups = defaultdict(list)
    for i, text in docs:
        groups[sha(re.sub(r"[\x20\x09-\x0D]", "", text or ""))].append((-len(text or ""), i))
    return {i: (min(rows)[1], len(rows), key) for key, rows in groups.items() for _, i in rows}


def without_repeats(docs, span):
    """id -> (words, removed, remaining text)."""
    split = {i: words(text) for i, text in docs}
    seen = Counter(tuple(w[j:j + span]) for w in split.values() for j in range(len(w) - span + 1))
    out = {}
    for i, w in split.items():
        gone = {j + d for j in range(len(w) - span + 1) if seen[tuple(w[j:j + span])] > 1 for d in range(span)}
        out[i] = len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)
    return out


def targets(sizes, weights=(5, 2, 1), cap=3):
    """Target by source: share by weight, and share again what goes over the caps."""
    order = sorted(s for s in sizes if s is not None) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out, open_ones, left = {}, set(order), float(sum(sizes.values()))
    while open_ones:
        level = left / sum(weight[s] for s in open_ones)
        over = {s for s in open_ones if cap * sizes[s] < level * weight[s]}
        if not over:
            return out | {s: level * weight[s] for s in open_ones}
        for s in over:
            out[s] = cap * sizes[s]
            left -= out[s]
        open_ones -= over
    return out


def base_spans(text):
    """Strict personal-data spans with the patterns as written."""
    text, out = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = [int(c) for c in m[0] if c.isdigit()]
        total = sum(x if k % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for k, x in enumerate(reversed(d)))
        if 13 <= len(d) <= 19 and total % 10 == 0:
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append(("phone", *m.span()))
    return out
