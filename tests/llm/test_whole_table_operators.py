"""Repeated lines, periodic runs and the table's manifest against brute force, on made-up texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
from rows import odd_rows, table

from climaid.llm import merkle_manifest, periodic_runs, repeated_lines


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def ordered(rows):
    return sorted(rows, key=str)


# Repeated lines

LINES = ["Menu", " menu\t", "MENU É", "menu é", "", "  ", "own", "Notice", "notice \r"]


def line_rows():
    pick = random.Random(3)
    rows = [(i, "\n".join(pick.choice(LINES) + (f" {i}" if pick.random() < 0.4 else "") for _ in range(pick.randrange(9))), "en", "s", 1, None, None) for i in range(40)]
    return rows + odd_rows()


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def without_lines(rows, least, keep_first=False):
    docs = [(r[0], (r[1] or "").split("\n")) for r in rows]
    count = Counter(key for _, lines in docs for key in {line_key(line) for line in lines})
    first = {}
    for doc_id, lines in docs:
        for key in map(line_key, lines):
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, lines in docs:
        kept, seen = [], set()
        for line in lines:
            key = line_key(line)
            if key and count[key] >= least:
                if not keep_first or doc_id is None or first[key] != doc_id or key in seen:
                    continue
                seen.add(key)
            kept.append(line)
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return ordered(out)


def test_lines_of_many_documents_go(spark):
    rows = line_rows()
    documents = table(spark, rows).repartition(5)
    for least, keep_first in ((2, False), (5, True)):
        expected = without_lines(rows, least, keep_first)
        assert sum(r[3] for r in expected) > 20
        for held in (0, 1_000):  # joined to the documents, and held by every task
            found = repeated_lines.without_repeated_lines(documents, least, keep_first, held_repeats=held)
            assert ordered(tuple(r) for r in found.collect()) == expected


def test_a_full_filter_changes_no_count(spark, monkeypatch):
    """Lines that share their bits with others are suspected, but not counted as repeats."""
    monkeypatch.setattr(repeated_lines, "seen_twice", lambda documents: np.full(1 << 17, 255, np.uint8))
    documents = table(spark, line_rows())
    found = {r["n_documents"] for r in repeated_lines.repeated_lines(documents, 3).collect()}
    assert min(found) >= 3
    assert repeated_lines.repeated_lines(documents, 1).where("n_documents < 2").count() == 0


def test_lines_of_an_empty_table(nothing):
    assert repeated_lines.without_repeated_lines(nothing).count() == 0


# Periodic runs


def runs_by_shifts(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= 3 * period:
                found.setdefault((start, at + period), period)
            at += at == start
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def repetitive_text(pick: random.Random) -> str:
    words, letters = [], pick.choice(["ab", "abc", "abcdefghijklmnop"])
    for _ in range(pick.randrange(6)):
        unit = [pick.choice(letters) for _ in range(pick.choice([1, 2, 3, 7, 12, 23, 48]))]
        if pick.random() < 0.5:  # a shorter period inside a longer one
            unit += [pick.choice(letters), "x"][: pick.randrange(1, 3)] * pick.randrange(1, 30)
        words += (unit * pick.choice([1, 1, 3, 4]))[: pick.choice([None, -1, -2])]
    return pick.choice([" ", "\n", " \t"]).join(words)


def test_runs_of_every_period(spark):
    pick = random.Random(11)
    texts = [repetitive_text(pick) for _ in range(150)]
    rows = [(i, text, None, None, None, None, None) for i, text in enumerate(texts)] + odd_rows()
    found = periodic_runs.find_runs(table(spark, rows).coalesce(3), min_words=5).collect()
    expected, periods = [], set()
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [r for r in runs_by_shifts(words) if r[1] >= 5] if len(words) < 5_000 else None
        if runs is None:  # the long text repeats one passage 3,000 times
            period = len(words) // 3_000
            runs = [(0, len(words), period)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected.append((doc_id, runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
        periods |= {period for _, _, period in runs}
    assert len(periods) > 20 and max(periods) > 40
    assert ordered((r["doc_id"], [tuple(run) for run in r["runs"]], r["collapsed"]) for r in found) == ordered(expected)


def test_the_strongest_run_is_described(spark):
    text = " ".join(["q"] + ["a", "b"] * 12 + ["x", "y", "z"] * 12)  # both periods stand there 12 times
    row = periodic_runs.describe_runs(table(spark, [(1, text, None, None, None, None, None), (2, None, None, None, None, None, None)])).orderBy("doc_id").collect()
    assert tuple(row[0]) == (1, 2, 1, 24, 2, 12_000, sha("1,24,2\n", "25,36,3\n"), sha("q a b x y z"))
    assert tuple(row[1]) == (2, 0, None, None, None, None, sha(), sha())


def test_runs_of_an_empty_table(nothing):
    assert periodic_runs.describe_runs(nothing).count() == 0


# Manifest


def tree_of(nodes):
    """Root and, for each node, its siblings before and behind it on every level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(([nodes[j] for j in run if j < i], [nodes[j] for j in run if j > i]))
        nodes, members = [sha(*(nodes[j] for j in run)) for run in runs], [sum((members[j] for j in run), []) for run in runs]
    return nodes[0], paths


def manifest_by_hand(rows):
    def leaf(row, text):
        return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))

    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0] or 0, leaf(row, row[1]), leaf(row, row[5])))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree_of([r[2] for r in sorted(sources[name])]) for name in names]
    root, tops = tree_of([top for top, _ in trees])
    out = []
    for name, (subroot, inner), outer in zip(names, trees, tops):
        for (known, doc_id, own, received), path in zip(sorted(sources[name]), inner):
            folded = received
            for before, behind in path + outer:
                folded = sha(*before, folded, *behind)
            proof = sha(*(d for before, behind in path + outer for d in before + behind))
            out.append((doc_id if known else None, own, subroot, root, proof, folded, folded == root))
    return ordered(out)


def test_manifest_proves_every_document(spark):
    pick = random.Random(5)
    rows = [(2**60 + 7 * i, f"text {i}", "en", pick.choice(["é", "z", "a", "B", "a"]), i, f"text {i}" if i % 3 else "damaged", None) for i in range(130)]
    rows += odd_rows() + [(1, "alone", "en", f"host{i}", 1, "alone", None) for i in range(25)]
    expected = manifest_by_hand(rows)
    assert {r[-1] for r in expected} == {True, False}
    documents = table(spark, rows).repartition(4)
    for levels in (1, 2, 8):  # superblocks of 3, 9 and 6,561 nodes
        found = merkle_manifest.manifest(documents, received="fingerprint", levels=levels)
        assert ordered(tuple(r) for r in found.collect()) == expected


def test_an_undamaged_table_is_verified(spark, nothing):
    assert {r["verified"] for r in merkle_manifest.manifest(table(spark, odd_rows())).collect()} == {True}
    assert merkle_manifest.manifest(nothing).count() == 0
