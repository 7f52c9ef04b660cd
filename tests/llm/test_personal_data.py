import base64
import random
import re
import time
import tracemalloc

from quarry.llm.personal_data import KINDS, SpanField, find_spans, fit_spans, luhn, pattern_spans, personal_data, redact
from tests.llm.rows import SCHEMA, documents, odd_texts

# All addresses and numbers here are made up for the tests.


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (rule, keep) in rules.items() for m in re.finditer(rule, text) if keep(m[0])]


def test_patterns_equal_plain_expressions():
    rnd = random.Random(6)
    parts = ["a@b.c", "x_y@", "@", ".", "..", "1", "255", "256", "007", " ", "-", "+", "+1 (555) 010-0199", "4111 1111 1111 1111", "(", "é", "_d@x.y-z", "٣"]
    for _ in range(20_000):
        text = "".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 12)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    began = time.process_time()
    for text in ("a" * 300_000 + " b@c.d", "1" * 100_000, "@" * 100_000, "9.9" * 50_000, "a.b@" * 50_000):
        pattern_spans(text)
    assert time.process_time() - began < 10


def test_best_spans_equal_trying_all():
    rnd = random.Random(8)
    parts = ["7", "4321", "@", ".", "-", " ", "ab", "(", "+"]
    for _ in range(300):
        region = "".join(rnd.choice(parts) for _ in range(rnd.randrange(1, 9)))
        field = SpanField()
        cuts, spans = field.candidates(region)
        spans = [(cuts[i], cuts[j], features) for i, j, features in spans]
        field.weights = {(kind, f): rnd.uniform(-1, 3) for _, _, features in spans for f in features for kind in KINDS}
        worth = lambda found: sum(next(field.score(kind, f) for i, j, f in spans if (i, j) == (a, b)) for kind, a, b in found)

        def most(start):
            later = [max(field.score(kind, f) for kind in KINDS) + most(b) for a, b, f in spans if a >= start]
            return max([0.0, *later])

        assert abs(worth(field.best(region)) - most(0)) < 1e-9, region


def test_long_text_of_digits_and_letters_takes_seconds():
    # Random bytes stand in for an attached file.
    attached = base64.b64encode(random.Random(2).randbytes(750_000)).decode()
    field = SpanField().learn([("+1 555-0100-999", [("phone", 0, 15)])])
    began = time.process_time()
    tracemalloc.start()
    find_spans(attached, field)
    find_spans(" ".join(str(i) for i in range(30_000)), field)
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
    assert time.process_time() - began < 60


def test_sample_holds_different_texts(spark):
    rnd = random.Random(3)
    texts = [t for t, _ in made_up(rnd, 50)]
    copies = documents(spark, texts + texts[:1] * 2_000)
    assert fit_spans(copies, 50).weights == fit_spans(documents(spark, texts), 50).weights


def made_up(rnd, n):
    """Sentences around made-up addresses and phone numbers."""
    for _ in range(n):
        phone = f"+1 ({rnd.randrange(200, 999)}) 555-{rnd.randrange(1000, 9999)}"
        thing = rnd.choice([phone, f"user{rnd.randrange(99)}@mail.example", ".".join(str(rnd.randrange(256)) for _ in range(4)),
                            f"{rnd.randrange(10**15, 10**16)}", f"chapter {rnd.randrange(99)}", "nothing"])
        yield f"some words before {thing} and after", phone


def test_field_adds_phone_numbers_without_country_code(spark):
    rnd = random.Random(3)
    field = fit_spans(documents(spark, [t for t, _ in made_up(rnd, 400)]))
    held_out = [(phone.split(" ", 1)[1], text) for text, phone in made_up(rnd, 100)]
    texts = [f"call {phone} today" for phone, _ in held_out] + [f"in chapter {i} of 12 parts" for i in range(50)]
    got = [r for r in personal_data(documents(spark, texts), field).orderBy("row.doc_id").collect()]
    found = sum([tuple(s) for s in r["spans"]] == [("phone", 5, 5 + len(p))] for r, (p, _) in zip(got, held_out))
    assert found >= 90
    assert sum(len(r["spans"]) for r in got[100:]) <= 2


def test_redaction_and_odd_rows(spark):
    texts = odd_texts() + ["write to me.too@mail.example or 10.1.2.3!"]
    docs = documents(spark, texts).selectExpr("*", "'x' as spans", "'y' as redacted")
    got = redact(docs, SpanField())
    assert got.columns == docs.columns
    rows = {r["doc_id"]: r for r in got.collect()}
    assert rows[len(texts) - 1]["text"] == "write to [EMAIL] or [IP]!" and rows[len(texts) - 1]["n_chars"] == 25
    assert all(rows[i]["text"] == t for i, t in enumerate(texts[:-1])) and rows[0]["spans"] == "x"
    assert redact(spark.createDataFrame([], SCHEMA), fit_spans(spark.createDataFrame([], SCHEMA))).count() == 0
