from __future__ import annotations

import hashlib
import re

from gapscope.llm.personal_data import find_personal_data, masked_text, personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]


# Made-up addresses and numbers; none belongs to anybody.
ODD = [
    None, "", "a@b", "a@b.c", "x@y.z@u.v.w", "p.q%r@s-t.u..v", "é ü ann.lee@mail.example.com, +1 (017) 555-7713.",
    "a@b.cd%x@e.fg h@-.-", "1.2.3.4.5.6.7.8", "256.1.1.1 001.002.003.255 9.9.9.9999999999999999999999",
    "4111 1111 1111 1111", "4111-1111-1111-1112 and 4111111111111111", "1 2  3 4 5", "+1 2", "+49 (0)30 123456 +33 1 23 45 67 89-",
    "1\x012 a\x01b@c.d", "5" * 30_000, "1 " * 20_000, "a" * 50_000 + "@b.c", "x." * 20_000 + "@" + "y." * 20_000, "1.2.3." * 9_000,
    "+1" * 9_000, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "@@..++", "🙂 a@b.co 🙂 4111 1111 1111 1111",
]


def test_base_forms_in_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id BIGINT, text STRING").selectExpr("*", "1 AS spans")
    got = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    for doc_id, text in enumerate(ODD):
        base = [f"{s.kind}:{s.start}:{s.end}" for s in got[doc_id] if s.base]
        assert base == expected(text), (text or "")[:80]
    assert find_personal_data(docs.where("FALSE")).collect() == []


def test_base_forms_in_the_whole_table(spark, medium_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{medium_dir}/documents.parquet").collect()}
    rows = personal_data(spark, medium_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(b.startswith(k) for b in base) for k in PATTERNS]
        assert set(base) <= set(r.spans.split(","))
    secrets = sum(len(re.findall(r'token = "[0-9a-f]{40}"', t or "")) for t in texts.values())
    assert secrets and sum(r.spans.count("secret:") for r in rows) >= secrets


def test_masking(spark):
    docs = spark.createDataFrame([(1, "é a@b.co or 4111 1111 1111 1111!"), (2, "plain")], "doc_id BIGINT, text STRING")
    rows = docs.join(find_personal_data(docs), "doc_id").select("doc_id", masked_text("text", "spans").alias("t")).collect()
    assert {r.doc_id: r.t for r in rows} == {1: "é [EMAIL] or [CARD]!", 2: "plain"}
