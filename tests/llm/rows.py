"""Small document tables for the tests of the text operators; all texts are made up."""

WORDS = "river stone cloud meadow lantern copper harbour violet thunder marble willow ember glacier orchard saffron tunnel".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score string"


def prose(seed: int, words: int = 60) -> str:
    picked = [WORDS[(seed * 7 + i * i + i * seed) % len(WORDS)] + str(seed % 3) * (i % 5 == 0) for i in range(words)]
    return ". ".join(" ".join(picked[i : i + 8]).capitalize() for i in range(0, words, 8)) + ".\n"


def odd_rows() -> list[tuple]:
    """Nulls in every column, empty, blank and very long texts, repeated rows and repeated ids."""
    texts = [None, "", " \n\t ", "one", prose(1), prose(1), prose(2), "é 日本 😀 " * 3, prose(3) * 3000, "\x00\x01 odd", "x" * 70_000]
    rows = [(i, t, "en", f"site{i % 2}.org", len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return rows + [rows[4], (4, prose(9), None, None, None, None, None), (None, prose(1), "en", None, 1, None, None), (None, None, None, None, None, None, None)]


def table(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, SCHEMA)
