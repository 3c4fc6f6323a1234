"""The text operators against brute force, exact round trips and held-out rows."""

import base64
import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import functions as F
from rows import WORDS, odd_rows, prose, table

from climaid.llm import (
    benchmark_leaks,
    context_tree,
    language,
    personal_data,
    quality,
    queries,
    sentence_pieces,
    simhash,
    sketches,
    token_records,
    warc,
)
from climaid.llm.components import connected_components

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def crc(value) -> int:
    return zlib.crc32(str(value).encode())


# Archives


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, digest string")


PAGES = [
    (5, "http://a.org/x y", "<p>same</p>", "own"), (2, None, "<p>same</p>", None), (9, "http://a.org/é", "<p>same</p>", None), (7, "u", None, None),
    (8, "u", "", None), (3, "u", "<p>é other</p>" * 500, None), (4, "u\r\nX: y", "<p>WARC/1.1\r\n\r\n</p>", None), (None, "u", "<p>same</p>", None),
    (None, "u", "alone", None), (3, "u", "<p>é other</p>" * 500, None),
]


def test_archives_keep_sizes_digests_and_first_holders(spark, tmp_path):
    manifest = warc.write_archives(pages(spark, PAGES), str(tmp_path / "a"), shard_bytes=4_000, file_bytes=300)
    assert manifest.count() > 2
    found = Counter(tuple(r)[:5] for r in warc.read_archives(manifest).collect())
    expected, seen = Counter(), set()
    for page_id, _, html, _ in sorted(PAGES, key=lambda r: (r[0] is None, r[0] or 0)):
        payload = (html or "").encode()
        holder = min(r[0] for r in PAGES if r[2] in (html, html or None) or (r[2] or "") == (html or "") if r[0] is not None) if html != "alone" else None
        first = holder is None or page_id == holder and payload not in seen
        seen.add(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id, len(payload), digest, "response" if first else "revisit", None if first else holder] += 1
    assert found == expected


def test_archives_are_the_same_for_any_partitioning(spark, tmp_path):
    rows = [(i, f"http://a.org/{i}", prose(i % 17), None) for i in range(300)]
    runs = [
        warc.write_archives(pages(spark, rows[::step]).repartition(parts), str(tmp_path / str(parts)), shard_bytes=20_000, file_bytes=3_000)
        for step, parts in ((1, 2), (-1, 7))
    ]
    listed = [sorted((r.shard, r.file, r.records, r.sha1) for r in run.collect()) for run in runs]
    assert listed[0] == listed[1] and len(listed[0]) > 3
    assert warc.read_archives(runs[0]).count() == 300


def test_no_pages_give_no_archive(spark, tmp_path):
    assert warc.read_archives(warc.write_archives(pages(spark, []), str(tmp_path / "none"))).count() == 0


# Language


def test_languages_are_told_apart_without_a_declaration(spark):
    texts = {"en": "the house and the water with this morning ", "de": "das haus und der garten mit nicht schön ", "fr": "la maison et le jardin avec très être "}
    rows = [(i, texts[lang] * (1 + i % 4), None if i % 5 == 0 else lang, f"http://h{i % 3}.{lang}/x") for i, lang in enumerate(list(texts) * 20)]
    rows += [(900, "Привет мир как дела сегодня утром " * 3, None, None), (901, None, "fr", "http://h0.fr/"), (902, "", None, None)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, declared string, address string")).collect()}
    assert all(found[i].language == list(texts)[i % 3] and found[i].accepted for i in range(60))
    assert not found[900].accepted and found[901].language == "fr" and 902 in found


def test_every_declared_language_is_told_apart_however_rare(spark, monkeypatch):
    monkeypatch.setattr(language, "TRAINING_TEXTS", 20)
    random.seed(4)
    # Made-up languages of made-up words; the last of them has two declared texts, the first 400.
    names = [a + b for a in "abcdefg" for b in "klmnopqrst"]
    words = {n: ["".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)] for n in names}
    rows = [(n, n) for n in names for _ in range(400 if n == names[0] else 2 if n == names[-1] else 3)] + [(n, None) for n in names]
    texts = [(i, " ".join(random.choices(words[n], k=60)), declared, None) for i, (n, declared) in enumerate(rows)]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(texts, "doc_id long, text string, declared string, address string")).collect()}
    assert all(found[i].language == n and found[i].accepted for i, (n, declared) in enumerate(rows) if declared is None)


def test_language_of_markup(spark):
    page = [(1, "https://m.site.fr/a", '<html lang="fr-CA"><script>the</script><p>la maison</p></html>', None), (2, None, None, None)]
    row = language.page_evidence(pages(spark, page)).orderBy("doc_id").first()
    assert row.declared == "fr-CA" and "maison" in row.text and "the" not in row.text


def test_language_stage_keeps_columns_and_odd_rows(odd, nothing):
    kept = language.in_known_language(odd)
    assert kept.columns == odd.columns and {4, 5, 6, None} <= {r.doc_id for r in kept.collect()}
    assert language.in_known_language(nothing).count() == 0


# Scores


def test_word_scores_equal_a_direct_count_and_tree_learns(odd, monkeypatch):
    monkeypatch.setattr(context_tree, "COMMON_WORDS", 5)  # most words take the joined path
    rows = odd_rows()
    counts = Counter()
    for doc_id, text, *_ in rows:
        if doc_id is None or crc(doc_id) % 10:
            counts.update([*(text or "").encode().lower().split(), None])
    total, distinct = sum(counts.values()), len(counts)

    def base(text):
        return sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*(text or "").encode().lower().split(), None])

    found = context_tree.score_texts(odd).collect()
    assert sorted(round(r.base_score, 4) for r in found) == sorted(round(base(t), 4) for _, t, *_ in rows)
    assert {r.train_tokens for r in found} == {total}
    assert all(r.bits_per_byte < 1 for r in found if r.doc_id == 8) and all(r.bits_per_byte is None for r in found if r.n_bytes == 0)


def test_scoring_nothing(nothing):
    assert context_tree.score_texts(nothing).count() == 0


def test_tree_gives_probabilities_that_add_up_to_one():
    import numpy as np

    from climaid.llm.text import byte_blocks

    code, n = context_tree.successions(next(byte_blocks([prose(3).encode() * 5], context_tree.DEPTH)))
    every = np.unique(code >> 8)[:, None] << 8 | np.arange(256)  # each context before each byte
    counts = np.zeros(every.size, np.int64)
    counts[np.searchsorted(every.ravel(), code)] = n
    nodes, sums, _ = zip(*(context_tree.branches(every.ravel(), counts, bit) for bit in range(8)))
    logs = context_tree.run_logs(every.ravel(), counts, context_tree.shared_nodes(np.concatenate(nodes), np.concatenate(sums)))
    assert np.allclose((10.0 ** logs.reshape(every.shape)).sum(axis=1), 1, atol=1e-4)


def test_rare_contexts_count_however_large_the_corpus(spark, monkeypatch):
    # "qxjk" is always followed by "w", but only once in some 20,000 bytes.
    rows = [(i, "qxjkw" + "abcd efgh " * 2000) for i in range(1, 30)] + [(100 + i, "qxjk" + c) for i, c in enumerate("wz")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.score for r in context_tree.score_texts(documents).collect()}
    assert scores[100] > scores[101] + 1 and scores[100] > -3
    monkeypatch.setattr(context_tree, "COMMON_RUNS", 10)  # most runs take the joined path
    assert {r.doc_id: r.score for r in context_tree.score_texts(documents).collect()} == pytest.approx(scores, rel=1e-5)


# Versions


def test_versions_equal_a_direct_comparison(spark, monkeypatch):
    monkeypatch.setattr(sketches, "BLOCK_IDS", 4)
    rows = [(i * 5 % 97, prose(i, 10 + i * 9) if i % 7 else None, "en", "s", 0, None, None) for i in range(1, 40)]
    ordered = sorted(((r[0], r[1] or "") for r in rows), reverse=True)

    def parts(text):
        return {p for p in re.split(sketches.PARAGRAPH_END, text) if p.strip(" ")}

    def near(a, b):
        return 1 - len(a ^ b) / (len(a) + len(b)) if a or b else 1.0

    found = {r.doc_id: r for r in sketches.compare_versions(table(spark, rows)).collect()}
    assert len(found) == len(rows)
    for at, (doc_id, text) in enumerate(ordered):
        after, half = ordered[(at + 1) % len(ordered)][1], len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[doc_id]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.near_edited == pytest.approx(near(parts(text), parts(edited)))
        assert row.near_next == pytest.approx(near(parts(text), parts(after)))


def test_unchanged_half_of_one_line_texts_is_seen_in_any_script(spark):
    sentences = ["The river rose. He left. ", "Река поднялась. Он ушёл. ", "川が増水した。彼は去った。"]
    for sentence in sentences:
        # Numbers make every sentence another one.
        rows = [(i, "".join(sentence.replace(mark, f" {i} {n}{mark}") for n in range(20)), "en", "s", 0, None, None) for i in (1, 2) for mark in [sentence.strip()[-1]]]
        assert all(0.3 < r.near_edited < 0.7 and r.near_next == 0 for r in sketches.compare_versions(table(spark, rows)).collect())


def test_a_round_takes_out_all_digests_that_have_a_cell_of_their_own(spark):
    keys = F.transform(F.sequence(F.lit(1), F.lit(10)), lambda i: F.xxhash64(i))
    found = spark.range(1).select(keys.alias("keys")).select(sketches.peeled(sketches.sketch(F.col("keys"), 5), 5, F.lit(3)).alias("found"))
    assert found.first().found == 10


def test_versions_of_odd_rows(odd, nothing):
    found = sketches.compare_versions(odd).collect()
    assert len(found) == len(odd_rows())
    assert len({r.fingerprint for r in found if r.doc_id in (None, 4, 5) and r.n_chars == len(prose(1))}) == 1
    assert sketches.compare_versions(nothing).count() == 0


# Near duplicates


def brute_components(rows, shingle_words, most):
    prints = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + shingle_words]) for i in range(max(len(words) - shingle_words + 1, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= most:
                    label[a], changed = label[b], True
    return {i: (f"{prints[i]:016x}", label[i]) for i in prints}


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    for name, value in (("SHARD_SIZE", 20), ("DIRECT_SIZE", 8)):  # trees with many leaves
        monkeypatch.setattr(simhash, name, value)
    random.seed(4)
    rows = [(i, prose(i % 40, 300)) for i in range(120)]
    rows = [(i, " ".join(w for w in t.split() if random.random() > 0.004 * (i % 3))) for i, t in rows] + [(200, None), (201, ""), (202, "One  two"), (203, "one TWO")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == brute_components(rows, 4, 4)


def test_all_close_fingerprints_meet_in_a_leaf():
    import numpy as np

    random_bits = np.random.default_rng(1)
    base = random_bits.integers(0, 1 << 63, 3000, np.uint64)
    prints = np.unique(np.concatenate([base, base[:400] ^ np.uint64(0b10010000001), base[:300] ^ np.uint64(1 << 40 | 1 << 3 | 1 << 60 | 1 << 21)]))
    close = {(a, b) for a in range(len(prints)) for b in np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 4).tolist() if a < b}
    trees = simhash.segment_trees(prints[::3], len(prints) * 60, 4)
    together = {(a, b) for tree in trees for rows, _ in tree.shards(prints) for s in [set(rows.tolist())] for a, b in close if a in s and b in s}
    assert len(close) >= 700 and together == close and all(tree.leaves > 3 for tree in trees)


def test_one_document_of_each_group_stays(odd, nothing):
    kept = simhash.keep_first(odd)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == odd.columns and ids[None] == 2 and ids[4] == 1 and 5 not in ids and 1 not in ids and ids[0] == 1
    assert simhash.keep_first(nothing).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 60)] + [(3, 3), (None, 2), (200, 199), (199, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 60), 7), 199: 199, 200: 199}


# Quality


def test_quality_of_held_out_texts(spark):
    rows = [(i, prose(i) if i % 2 else re.sub(r"(\w+)", r"\1###", prose(i)).upper()) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(900, None), (None, 1)], "doc_id long, label int")
    found = quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(found) == 402 and len(held) > 40 and all(r.held_out == (crc(r.doc_id) % 5 == 0) for r in found)
    assert sum((r.score > 0.5) == (r.doc_id % 2 == 1) for r in held) >= 0.97 * len(held)


def test_quality_without_labels_or_rows(spark, odd, nothing):
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.score_quality(odd, labels).where("score between 0 and 1").count() == len(odd_rows())
    assert quality.score_quality(nothing, labels).count() == 0


# Personal data; the addresses and numbers are made up


def test_patterns_find_what_they_state():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    for text in ("a@b.c@d.e", "@@a@b.cc x@y@z.w", "a.b@c", "%@a.b.c.", "é@a.b", "x@-.-@a.b", ""):
        assert list(personal_data.emails(text)) == [m.span() for m in email.finditer(text)]
    base, failed = personal_data.base_spans("é 10.0.0.1, 4111-1111 1111 1111, +1 (555) 010-9999, 300.1.1.1, 4111111111111112")
    assert personal_data.written(base) == "ip:2:10,card:12:31,phone:33:50" and failed


def test_field_adds_spans_and_masks_them(spark):
    card, phone = "4111111111111111", "+1 (555) 010-9999"
    texts = [f"call {phone} now", f"card {card} ok", "mail me.x@site.org today", "host 10.0.0.1 up", "room 12 at 10:30", "in 2019 and 2020"]
    rows = [(i, f"{prose(i, 8)} {texts[i % 6]} {i}") for i in range(120)] + [(500, f"pay {phone} {card} now"), (501, None), (502, "")]
    documents = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars int")
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents).collect()}
    assert found[500].base_spans == "" and found[500].spans == "phone:4:21,card:22:38" and found[501].spans == ""
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(documents).collect()}
    assert masked[500].text == "pay [PHONE] [CARD] now" and masked[500].n_chars == 22 and masked[501].text is None


def test_masking_odd_rows(odd, nothing):
    assert personal_data.mask_personal_data(odd).count() == len(odd_rows())
    assert personal_data.find_personal_data(nothing).count() == personal_data.mask_personal_data(nothing).count() == 0


# Benchmark items


def edited(text: str, share: float, seed: int) -> str:
    random.seed(seed)
    letters = list(text)
    for at in random.sample(range(len(letters)), int(share * len(letters))):
        letters[at] = random.choice(["", "q", letters[at] + "z"])
    return "".join(letters)


def test_items_are_found_after_edits(spark):
    items = [(i, edited(prose(i + 50, 40), 0.5, i)) for i in range(60)] + [(99, "short one"), (98, None), (97, "")]
    rows = [(i, prose(i, 80) + edited(items[i][1], 0.1, 1000 + i).upper() + prose(i + 1, 80)) for i in range(60)]
    rows += [(200 + i, prose(i, 160)) for i in range(30)] + [(300, None), (301, "a  Short\none b"), (302, "a short onex")]
    found = benchmark_leaks.find_items(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert len(pairs & {(i, i) for i in range(60)}) >= 57 and (301, 99) in pairs
    assert not {p for p in pairs if p[0] != p[1]} - {(301, 99)}


LETTERS = {"words": None, "japanese": "あいうえおかきくけこさしすせそたちつてとなにぬねの日本語東京何時質問答えは"}


def passage(pick: random.Random, size: int, script: str) -> bytes:
    """About ``size`` bytes of made-up text; the Japanese letters have no blanks between them."""
    if LETTERS[script]:
        return "".join(pick.choices(LETTERS[script], k=size // 3)).encode()
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ing"]) for _ in range(size)).encode()[:size].strip()


@pytest.mark.parametrize(("size", "script"), [(30, "words"), (45, "words"), (60, "words"), (120, "words"), (400, "words"), (90, "japanese")])
def test_items_of_every_size_are_found_up_to_the_most_edits(size, script):
    pick, changes = random.Random(size), np.random.default_rng(size)
    items = [passage(pick, size, script) for _ in range(100)]
    index = benchmark_leaks.ItemIndex(list(enumerate(items)), 0.2, benchmark_leaks.walks_needed(items, 0.2, 0.95))
    around = [(passage(pick, 200, script), passage(pick, 200, script)) for _ in items]
    blank = b"" if LETTERS[script] else b" "
    changed = [blank.join((a, benchmark_leaks.edited_copy(t, e, changes), b)) for t, e, (a, b) in zip(index.texts, index.edits, around)]
    found = {(text, item): edits for text, item, edits in index.search([b" ".join(t.lower().split()) for t in changed])}
    assert sum((i, i) in found for i in range(100)) >= 92  # 95 % expected; chance may take some


def test_search_by_pieces_equals_a_search_of_all_windows():
    pick = random.Random(4)
    items = [passage(pick, size, "words") for size in (24, 26, 30, 33)]
    index = benchmark_leaks.ItemIndex(list(enumerate(items)), 0.2, [0] * 4)
    changes = np.random.default_rng(1)
    texts = [passage(pick, 80, "words") + benchmark_leaks.edited_copy(pick.choice(index.texts), pick.randrange(9), changes) + b" end" for _ in range(60)]
    expected = set()
    for (text, words), (item, wanted) in itertools.product(enumerate(texts), enumerate(index.texts)):
        edits = int(benchmark_leaks.edits_within([wanted], [words], np.array([99]))[0])
        if edits <= index.edits[item]:
            expected.add((text, item, edits))
    assert len(expected) > 20 and set(index.search(texts)) == expected


def test_short_items_are_found_up_to_the_most_edits():
    items = [prose(i + 50, 20).encode()[:120] for i in range(40)]
    index = benchmark_leaks.ItemIndex(list(enumerate(items)), 0.2, benchmark_leaks.walks_needed(items, 0.2, 0.95))
    changed = [benchmark_leaks.edited_copy(index.texts[i % 40], int(0.19 * len(index.texts[i % 40])), np.random.default_rng(i)) for i in range(200)]
    assert len({text for text, item, _ in index.search(changed) if item == text % 40}) >= 180


def rare_words(seed: int, count: int) -> bytes:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=pick.randint(3, 9))) for _ in range(count)).encode()


def test_walks_are_left_out_only_where_they_find_nothing(monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "OPENING_BITS", 6)  # remembered beginnings often take each other's place
    changes, items = np.random.default_rng(5), [rare_words(i, 30) for i in range(20)]
    index = benchmark_leaks.ItemIndex(list(enumerate(items)), 0.2, [6] * 20)
    texts = [benchmark_leaks.edited_copy(t, 20, changes) for t in index.texts] + [rare_words(i, 60) for i in range(50, 90)]
    data, starts, *_ = benchmark_leaks.laid_out(texts)
    for _ in range(2):
        for hits, walk, (_, codes, *_) in zip(index.hits(texts), index.walks, index.tables, strict=True):
            held = Counter(codes.tolist())
            assert len(hits) == sum(held[code] for code in walk.signatures(data, starts)[1].tolist()) > 0
    passed = index.openings.passing(data, starts)
    assert sum(bits.bit_count() for bits in passed.tolist()) < 0.5 * 6 * len(starts)


def test_an_item_is_compared_once_where_it_stands():
    items = [rare_words(i, 30) for i in range(20)]
    index = benchmark_leaks.ItemIndex(list(enumerate(items)), 0.2, [3] * 20)
    places = list(benchmark_leaks.aligned(np.concatenate(list(index.hits([b"before " + t for t in index.texts])))))
    assert [(text, item) for text, item, *_ in places] == [(i, i) for i in range(20)]
    assert all(start - margin <= len("before ") <= start + margin for *_, start, margin in places)


def test_edit_distance_equals_the_textbook_table():
    def direct(wanted, window):
        row = [0] * (len(window) + 1)
        for i, a in enumerate(wanted, 1):
            row = [i] + row[:]
            above, row = row[1:], [i]
            for j, b in enumerate(window, 1):
                row.append(min(above[j - 1] + (a != b), above[j] + 1, row[j - 1] + 1))
        return min(row)

    random.seed(2)
    pairs = []
    for _ in range(40):
        wanted, window = (bytes(random.choices(b"abc", k=random.randint(1, 15))) for _ in range(2))
        pairs.append((wanted, window, direct(wanted, window)))
    wanted, windows, expected = zip(*pairs)
    assert benchmark_leaks.edits_within(wanted, windows, np.full(40, 99)).tolist() == list(expected)
    least = benchmark_leaks.edits_within(wanted, windows, np.full(40, 2))
    assert all(found == right if right <= 2 else found > 2 for found, right in zip(least.tolist(), expected))


def test_dropping_leaks_keeps_other_rows(spark, odd, nothing):
    items = spark.createDataFrame([(1, prose(2))], "item_id long, text string")
    kept = benchmark_leaks.without_leaks(odd, items)
    shared = [(None, prose(2), *[None] * 5), (None, prose(5), *[None] * 5), (7, "see " + prose(2), *[None] * 5), (7, prose(6), *[None] * 5)]
    assert {r["text"] for r in benchmark_leaks.without_leaks(table(spark, shared), items).collect()} == {prose(5), prose(6)}
    assert kept.columns == odd.columns and kept.count() == len(odd_rows()) - 1
    assert benchmark_leaks.without_leaks(nothing, items).count() == 0
    assert benchmark_leaks.find_items(odd, items.limit(0)).count() == 0


# Token records


def test_words_with_punctuation_get_the_tokenizers_own_tokens():
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    # Made up for the test: punctuation, marks and symbols where a word could be cut wrongly.
    texts = ["don't stop!'s a.'b x'll 're 'tis.", "foo\u2026. bar\u2026 .... foo, foo", "\u0130stanbul. \u0130. J\u030c. a\u0301. \u0958. \ufb01ne.", "x\u00b2. \u2167. \u4e2d\u6587\u3002 \u4e2d.", "a\x01b c\x01. \x01", "A" * 3000 + "." * 3000, "", "a_b_ __ x.\u00a0y\u2003z. \x85a."]
    whole = tokenizers.Tokenizer.from_file(file)
    words = token_records.WordTokens(file)
    found = [memoryview(ids).cast("H").tolist() for ids in words.encode([t.encode() for t in texts])]
    assert found == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_records_round_trip(spark, odd, nothing, tmp_path):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = tokenizers.Tokenizer.from_file(file)
    manifest = token_records.write_token_records(odd, str(tmp_path / "t"), file, end_id=1, file_bytes=50_000)
    found = sorted(token_records.read_token_records(manifest).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(len(found))]
    expected = defaultdict(set)
    for doc_id, text, *_ in odd_rows():
        tokens = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        expected[doc_id].add((len(tokens), zlib.crc32(b"".join(t.to_bytes(4, "little") for t in tokens))))
    assert all((r.n_tokens, r.ids_crc32) in expected[r.doc_id] for r in found) and len(found) == len(odd_rows())
    assert token_records.read_token_records(token_records.write_token_records(nothing, str(tmp_path / "n"), file, 1)).count() == 0


def test_damaged_records_are_noticed(spark, tmp_path):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    manifest = token_records.write_token_records(spark.createDataFrame([(1, prose(1))], "doc_id long, text string"), str(tmp_path / "d"), file, 1)
    entry = manifest.first().asDict()
    with open(entry["path"], "r+b") as out:
        out.seek(40)
        out.write(b"\xff\xff\xff")
    with pytest.raises(ValueError, match="damaged"):
        list(token_records.read_file(entry | {"start": 0}))


# SentencePiece


def test_pieces_equal_the_library_and_decode_back(spark, odd, nothing):
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    encoded = sentence_pieces.encode_texts(odd, file)
    texts = defaultdict(set)
    for doc_id, text, *_ in odd_rows():
        texts[doc_id].add(text or "")
    rows = encoded.collect()
    assert all(r.tokens in [library.encode(t) for t in texts[r.doc_id]] and r.n_tokens == len(r.tokens) for r in rows)
    assert all(r.text in texts[r.doc_id] for r in sentence_pieces.decode_texts(encoded, file).collect())
    pieces = sentence_pieces.transducer(file)
    for text in ("", "  a   b  ", " ", "\n\n x", "aaaa aaaaaaa", "hello" * 9, "___---___", "isn't 12345.678", "   \n   ", "ßüé" * 5):
        assert memoryview(pieces.encode(text)).cast("i").tolist() == library.encode(text)
    assert sentence_pieces.encode_texts(nothing, file).count() == 0


def test_pieces_of_random_texts_equal_the_library():
    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, pieces, pick = sentencepiece.SentencePieceProcessor(model_file=file), sentence_pieces.transducer(file), random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices("abehitx  \n\té日😀'.,-12²½_क\u093e\x00", k=pick.randint(1, 60)))
        assert memoryview(pieces.encode(text)).cast("i").tolist() == library.encode(text), repr(text)


def test_many_texts_are_decoded_together():
    pieces = sentence_pieces.transducer(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    texts = ["the  cat", "", " \n日é😀", "x"]
    tokens = [memoryview(pieces.encode(t)).cast("i").tolist() for t in texts]
    broken = [*tokens[3], pieces.bytes[0xC3], pieces.bytes[0xFF], *tokens[3]]
    assert pieces.decode(pa.array(tokens, pa.list_(pa.int32()))).to_pylist() == texts
    assert pieces.decode(pa.array([None, *tokens, broken], pa.list_(pa.int32())).slice(4)).to_pylist() == ["x", "x\ufffd\ufffd x"]


def test_stored_pieces_of_a_table_give_back_its_texts(odd, spark, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.piece_tokens(spark, str(tmp_path)).collect()
    assert sorted(r.decoded_sha256 for r in found) == sorted(hashlib.sha256((t or "").encode()).hexdigest() for _, t, *_ in odd_rows())


# Long runs of digits, whole texts and many files


def test_patterns_on_whole_texts_equal_plain_regular_expressions():
    """The four patterns as they read, tried from every place, with the checks on each match."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    plain = {"email": email, "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), "card": re.compile(r"[0-9]([\x20-]?[0-9])+"), "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")}

    def passes(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return {"email": True, "ip": all(int(p) <= 255 for p in text.split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    pick, parts = random.Random(8), ["a@b.c", "@", ".", "+", "-", " ", "(", "1", "25", "0007", "192.168.0.1", "4111 1111 1111 1111", "+47 22 33 44 55", "x", "é"]
    kinds = set()
    for _ in range(3_000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(25)))
        expected = [(kind, *m.span()) for kind, pattern in plain.items() for m in pattern.finditer(text) if passes(kind, m[0])]
        assert personal_data.base_spans(text)[0] == sorted(expected, key=personal_data.order), text
        kinds |= {kind for kind, _, _ in expected}
    assert kinds == set(plain)


def test_long_runs_of_digits_are_searched_at_once(spark):
    text = "7" * 1_000_000 + " 1.2.3." + "0" * 5_000 + "4"
    start = time.perf_counter()
    assert [span[0] for span in personal_data.base_spans(text)[0]] == ["ip"]
    assert time.perf_counter() - start < 1
    row = personal_data.find_personal_data(table(spark, [(1, text, None, None, None, None, None)])).first()
    assert (row["n_ip"], row["n_card"]) == (1, 0)


def test_several_tasks_read_several_files(spark, tmp_path):
    archives = warc.read_archives(warc.write_archives(pages(spark, PAGES), str(tmp_path / "a"), shard_bytes=4_000, file_bytes=300))
    assert len({r[0] for r in archives.select(F.spark_partition_id()).collect()}) > 1
    documents = table(spark, [(i, prose(i), None, None, None, None, None) for i in range(40)])
    manifest = token_records.write_token_records(documents, str(tmp_path / "t"), os.path.join(TOKENIZERS, "word_bpe_49k.json"), 1, file_bytes=500)
    tokens = token_records.read_token_records(manifest)
    assert len({r[0] for r in tokens.select(F.spark_partition_id()).collect()}) > 1 and tokens.count() == 40


def test_archives_are_the_same_for_pages_that_share_id_and_payload(spark, tmp_path):
    rows = [(1, f"http://a.org/{i}", "<p>same</p>", None) for i in range(20)]
    sums = {tuple(r["sha1"] for r in warc.write_archives(pages(spark, order).repartition(4), str(tmp_path / str(n))).collect()) for n, order in enumerate((rows, rows[::-1]))}
    assert len(sums) == 1


def test_only_the_texts_that_visit_a_block_are_split_again(spark):
    rows = spark.createDataFrame([(5, "One. Two."), (2_500, "Three."), (2_501, "Four.")], "doc_id long, text string")
    joined = sketches.with_next_text(rows)._jdf.queryExecution().optimizedPlan().toString().split("Join Inner")
    assert len(joined) == 2 and "xxhash64" in joined[0] and "xxhash64" not in joined[1]
