"""Dropping repeated lines against a plain walk over small made-up texts."""

import random

from socialspark.llm.repeated_lines import drop_repeated_lines

SCHEMA = "doc_id long, text string, key string, lines int, place string"
SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def expected(rows, min_chars, min_documents):
    held = {}
    for at, (doc_id, text) in enumerate(rows):
        for line in (text or "").split("\n"):
            key = lower(line.strip(SPACE))
            if len(key) >= min_chars:
                held.setdefault(key, set()).add(at)
    last = {k: max((rows[a][0] for a in at if rows[a][0] is not None), default=None)
            for k, at in held.items() if len(at) >= min_documents}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if last.get(lower(x.strip(SPACE)), doc_id) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def order(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_equal_to_a_plain_walk(spark):
    pick = random.Random(3)
    notices = ["Accept ALL cookies now", "ÉCLAIR ist ähnlich hier", "éCLAIR ist ähnlich hier", "short", "  Sign up\ttoday for news \r",
               " hard space stays there"]
    rows = []
    for i in range(120):
        lines = [pick.choice(notices + ["", f"own line number {i} {j}"]) for j in range(pick.choice([1, 2, 9, 40]))]
        rows.append((i, "\n".join(x.upper() if pick.random() < .2 else f"\t{x} " for x in lines)))
    rows += [(500, None), (501, ""), (502, "\n"), (503, "\n\n"), (504, "accept all cookies now\n" * 3000), (504, "other text\naccept all cookies now"),
             (None, "accept all cookies now\nx"), (7, rows[7][1])]
    frame = spark.createDataFrame([(i, t, "k", 1, None) for i, t in rows], SCHEMA)
    for min_chars, min_documents in ((10, 5), (1, 2), (10, 10_000)):
        found = [tuple(r) for r in drop_repeated_lines(frame, min_chars, min_documents).collect()]
        assert order(found) == order(expected(rows, min_chars, min_documents))


def test_a_line_stays_where_only_rows_without_id_hold_it(spark):
    frame = spark.createDataFrame([(None, "the same words", None, 0, None)] * 6, SCHEMA)
    assert {r.text for r in drop_repeated_lines(frame, 5, 2).collect()} == {"the same words"}


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
