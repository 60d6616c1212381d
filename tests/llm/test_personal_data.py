"""Personal data against the plain patterns; every address and number here is made up."""

import random
import re
import time

from thermalake.llm.personal_data import KINDS, find_personal_data, pattern_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def passes(kind, match):
        digits = [int(d) for d in re.findall("[0-9]", match)]
        if kind == "ip":
            return all(int(p) <= 255 for p in match.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return [(k, m.start(), m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PLAIN[kind], text) if passes(kind, m[0])]


def test_spans_equal_those_of_the_plain_patterns():
    rng = random.Random(3)
    for signs in ("a.@-", "12.0 ", "1+(). -9", "a1.@ +-é_"):
        for _ in range(4000):
            text = "".join(rng.choice(signs) for _ in range(rng.randrange(40)))
            assert pattern_spans(text) == plain_spans(text), text


def test_very_long_runs():
    n = 1_000_000
    texts = ["a" * n + " b@c.de", "1.2.3." + "7" * n, "7" * n + ".1.2", "@" * n, "a@" * (n // 2), "999." * (n // 4), "+1" + " " * n, "1.2.3." + "0" * n + "4"]
    began = time.process_time()
    found = [pattern_spans(t) for t in texts]
    assert time.process_time() - began < 20
    assert found == [[(0, n + 1, n + 7)], [], [], [], [], [], [], [(1, 0, n + 7)]]


def people(seed, n):
    """Texts with one piece of personal data each, in its usual form and in one that no pattern takes."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "tun", "sa", "re"]) for _ in range(rng.randint(1, 3)))
    for _ in range(n):
        around = [" ".join(word() for _ in range(rng.randint(5, 30))) for _ in range(2)]
        if rng.random() < 0.5:
            usual = f"{word()}.{word()}@{word()}.example.org"
            other = usual.replace("@", rng.choice([" (at) ", "(at)", "[at]"]))
        else:
            other = f"{rng.randint(10, 99)} {rng.randint(100, 999)} {rng.randint(1000, 9999)} {rng.randint(100, 999)}"
            usual = "+" + other
        yield usual, other, around


def test_tagger_adds_what_the_patterns_miss(spark):
    texts = [f"{a} {usual} {b}" for usual, _, (a, b) in people(1, 600)]
    held_out = [(other, f"{a} {other} {b}") for _, other, (a, b) in people(2, 200)]
    clean = [f"{a} 12 {b}, 3.5 (at) {a} 2024-07-01." for _, _, (a, b) in people(3, 200)]
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(table([*(t for _, t in held_out), *clean]), train_on=table(texts)).collect()}
    assert not any(r.base for r in got.values())
    hits = sum(any(text[s.start : s.end] == other for s in got[i].added) for i, (other, text) in enumerate(held_out))
    assert hits >= 180
    assert sum(len(got[i].added) for i in range(200, 400)) == 0
