"""What the operators compute, written plainly for few documents."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def near_duplicate_groups(docs, n, percent):
    """[(id, text)] to sorted (id, shingles, smallest id that links reach)."""
    sets = []
    for _, text in docs:
        w = WORD.findall(lower(text or ""))
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((docs[i][0] for i, x in enumerate(group) if x == g and docs[i][0] is not None), default=None) for g in set(group)}
    return [(docs[i][0], len(s), least[group[i]]) for i, s in enumerate(sets)]


def text_statistics(text):
    text = text or ""
    w = WORD.findall(text)
    triples = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i, t in enumerate(zip(w, w[1:], w[2:])) if triples[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def without_shared_lines(docs, min_docs):
    """[(id, text)] to (id, lines, lost lines, checksum of the rest)."""
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    found = defaultdict(set)
    for doc in docs:
        for line in (doc[1] or "").split("\n"):
            found[key(line)].add(doc)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(found[key(x)]) < min_docs]
        out.append((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return out


def source_targets(sizes, weights, most):
    """{source: size} to {source: target}."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, left = {}, sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in names if x not in fixed) for s in names if s not in fixed}
        over = [s for s in share if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def checksum(ids):
    return zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))
