"""Deduplication operators against brute force on small invented texts."""

from __future__ import annotations

import re

from recoforge.llm.line_dedup import drop_repeated_lines
from recoforge.llm.near_duplicates import near_duplicate_groups
from recoforge.llm.substring_dedup import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(1, None), (2, ""), (3, " \n"), (4, "é" * 300)]


def test_repeated_strings(texts, chance):
    base = "".join(chance.choice("abcdeé ") for _ in range(900))
    rows = ODD + [(5, base[:500]), (6, base[:500]), (7, "ab" * 200), (8, base[:99]), (9, base[40:139] + "!" + base[40:140])]
    rows += [(20 + k, "".join(base[a:a + chance.randint(50, 250)] for a in (chance.randint(0, 600), chance.randint(0, 600))))
             for k in range(20)]
    seen, want = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        spans = len(re.findall(b"\1+", bytes(gone)))
        want[doc] = (len(data), sum(gone), spans, bytes(c for c, g in zip(data, gone) if not g))
    got = {r[0]: (r[1], r[2], r[3], bytes(r[4])) for r in remove_repeated_strings(texts(rows)).collect()}
    assert got == want
    assert remove_repeated_strings(texts(rows).limit(0)).count() == 0


def test_repeated_lines(texts, chance):
    pool = [" ".join(chance.choice("abcdefgh") for _ in range(chance.randint(0, 9))) for _ in range(12)] + ["", "z " * 30]
    rows = [(1, None), (2, "")] + [(i, "\n".join(chance.choice(pool) for _ in range(chance.randint(1, 14))))
                                  for i in range(10, 110)]
    seen, want = set(), {1: None}
    for doc, text in rows[1:]:
        lines = text.split("\n")
        full, gone = [i for i, line in enumerate(lines) if WORD.search(line)], set()
        for a in range(len(full)):
            words = 0
            for b in range(a, len(full)):
                words += len(WORD.findall(lines[full[b]]))
                if words >= 13:
                    run = tuple(lines[i] for i in full[a:b + 1])
                    if run in seen:
                        gone |= set(range(full[a], full[b] + 1))
                    seen.add(run)
        want[doc] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(texts(rows), 13).collect()}
    assert got == want


def test_repeated_lines_go_with_their_short_end(texts):
    copy = "\n".join([" ".join(f"a{k}" for k in range(60)), " ".join(f"b{k}" for k in range(10)), "c"])
    got = {r["doc_id"]: r["text"] for r in drop_repeated_lines(texts([(1, copy), (2, copy), (3, copy + " d")])).collect()}
    assert got == {1: copy, 2: "", 3: "c d"}


def test_near_duplicates(texts, chance):
    base = [chance.choice("abcdefghijkl") + str(chance.randint(0, 99)) for _ in range(150)]
    rows = ODD + [(5, "a b"), (6, "A  b"), (7, "a")]
    for k in range(150):
        words = base[:]
        if k % 3 == 0:
            words = words[:chance.randint(60, 150)]
        else:
            for _ in range(chance.randint(0, 12)):
                words[chance.randrange(150)] = f"z{chance.randint(0, 9)}"
        rows.append((10 + k, " ".join(words)))
    sets = {}
    for doc, text in rows:
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    label = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[b] < label[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(texts(rows)).collect()}
    assert got == {doc: (len(sets[doc]), label[doc]) for doc in sets}
