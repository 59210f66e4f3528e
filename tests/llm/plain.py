"""Plain single-machine versions of corpus results, to compare the distributed ones with."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def filter_steps(rows: list, labels: list) -> dict[tuple, tuple]:
    """Replays every order of the five text filters on documents (doc_id, text, source), one filter at a time."""
    good = {r.doc_id for r in labels if r.quality == 1 and r.doc_id is not None}
    toxic = {r.doc_id for r in labels if r.toxic == 1 and r.doc_id is not None}
    smallest: dict[str, int] = {}
    for r in rows:
        if r.doc_id is not None:
            smallest[r.text or ""] = min(r.doc_id, smallest.get(r.text or "", r.doc_id))
    parts = defaultdict(list)
    for r in rows:
        text, words = r.text or "", WORD.findall(r.text or "")
        fails = ""
        fails += "A" * (len(words) < 50)
        fails += "B" * (100 * len(set(words)) < 65 * len(words))
        fails += "C" * (100 * len(re.findall("[A-Z]", text)) > 5 * len(text))
        fails += "D" * bool(re.search(r"[#$%&*|]", text))
        fails += "E" * (r.doc_id is not None and smallest[text] < r.doc_id)
        parts[r.source or ""].append((fails, r.doc_id in good, r.doc_id in toxic))
    found = {}
    for part, docs in parts.items():
        total: Counter = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                failing = sum(name in d[0] for d in docs)
                only = sum(d[0] == name for d in docs)
                total[name] += len(gone)
                lost = sum(d[1] for d in gone), sum(d[2] for d in gone)
                found[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), only, *lost)
        for key in [k for k in found if k[0] == part]:
            found[key] += (total[key[1][key[2] - 1]],)
    return found


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def variants(counts: dict[str, int], min_ratio: int = 2) -> dict[str, tuple]:
    """form, root, n, near words and form_n of each word, comparing all pairs."""
    forms, near = {}, {}
    for word, n in counts.items():
        own = [o for o in counts if one_edit_apart(word, o)]
        best = min(own, key=lambda o: (-counts[o], o.encode()), default=None)
        near[word] = len(own)
        forms[word] = best if best is not None and counts[best] >= min_ratio * n else None
    found = {}
    for word, n in counts.items():
        root = word
        while forms[root] is not None:
            root = forms[root]
        found[word] = (forms[word], root, n, near[word], counts.get(forms[word]))
    return found
