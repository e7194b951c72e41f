"""Pseudonyms keep formats and links; every personal value here is made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from panelrank.llm import pseudonyms
from tests.llm.rows import documents, odd_texts

KEY = "test key"


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def rewritten(spark, texts):
    rows = pseudonyms.pseudonymised(documents(spark, texts).withColumn("_old", F.lit(0)), KEY).collect()
    got = {r.document.doc_id: (r.text, r.n_replaced) for r in rows}
    return [got[i] for i in range(len(texts))]


def test_formats_stay_and_equal_values_stay_linked(spark):
    values = [
        ("4845168114407329", r"\d{16}"),
        ("4845-1681-1440-7329", r"\d{4}-\d{4}-\d{4}-\d{4}"),
        ("97.51.17.173", r"\d+(\.\d+){3}"),
        ("+1 (017) 555-7713", r"\+1 \(\d{3}\) \d{3}-\d{4}"),
        ("jo.Do34@mail7.example.com", r"[a-z]{2}\.[A-Z][a-z]\d\d@mail7\.example\.com"),
        ("04dbebab91ab85687d33eeaaf9ac699e1188f962", r"[0-9a-f]{40}"),
        ("1987-02-28", r"\d{4}-\d\d-\d\d"),
        ("28.02.1987", r"\d\d\.\d\d\.\d{4}"),
        ("28/02/1987", r"\d\d/\d\d/\d{4}"),
    ]
    texts = [f"Before {v}, {v} after é😀\n{v}" for v, _ in values] + [v for v, _ in values]
    new = rewritten(spark, texts)
    for i, (value, form) in enumerate(values):
        alone, n = new[len(values) + i]
        assert re.fullmatch(form, alone) and alone != value and n == 1, (value, alone)
        assert new[i] == (f"Before {alone}, {alone} after é😀\n{alone}", 3)
    card, spaced, address, *_, iso, dotted, slashed = (t for t, _ in new[len(values) :])
    assert luhn(card) and spaced.replace("-", "") == card
    assert all(int(o) < 256 for o in address.split("."))
    day = dt.date.fromisoformat(iso)
    assert dotted == day.strftime("%d.%m.%Y") and slashed == day.strftime("%d/%m/%Y")


def test_secrets_in_capitals(spark):
    small = "04dbebab91ab85687d33eeaaf9ac699e1188f962"
    new = rewritten(spark, [f'KEY = "{s}"' for s in (small, small.upper(), small[:20] + small[20:].upper())])
    assert new[0][0] != f'KEY = "{small}"' and new[0][1] == 1
    assert new[1] == new[2] == (new[0][0].upper(), 1)


def test_neighbouring_values_stay_apart(spark):
    phones = ["+1 (826) 555-4081", "+1-826-555-4081", "+49 30 1234567", "+49 3012345", "+44 20 7946 0958", "+44 20 794 0958"]
    others = ["190.137.223.204", "1987-02-28", "28.02.1987", "28/02/1987", "4845 1681 1440 7329", "4845168114407329", "22.jo@example.com", "+1 (017) 555-7713"]
    pairs = [(p, o) for p in phones for o in others]
    new = rewritten(spark, [*phones, *others, *[f"{p} {o} {p}" for p, o in pairs]])
    alone = dict(zip(phones + others, new, strict=False))
    assert all(t != v and n == 1 for v, (t, n) in alone.items())
    for (p, o), got in zip(pairs, new[len(alone) :], strict=True):
        assert got == (f"{alone[p][0]} {alone[o][0]} {alone[p][0]}", 3), (p, o)


def test_groups_of_phone_numbers(spark):
    dotted, numbered, short = rewritten(spark, ["+33 (06) 12.34.56.78", "+1 (826) 555-4081 2020", "+49 302 45 190.137.223.204"])
    assert re.fullmatch(r"\+33 \(\d\d\) \d\d\.\d\d\.\d\d\.\d\d", dotted[0]) and dotted[1] == 1
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4} 2020", numbered[0]) and numbered[1] == 1
    assert short == ("+49 302 45 " + rewritten(spark, ["190.137.223.204"])[0][0], 1)


def test_month_first_dates(spark):
    iso, slashed, none = rewritten(spark, ["1999-12-31", "12/31/1999", "02/30/1999 and 13/31/1999"])
    assert slashed == (dt.date.fromisoformat(iso[0]).strftime("%m/%d/%Y"), 1)
    assert none == ("02/30/1999 and 13/31/1999", 0)


def test_other_texts_stay(spark):
    texts = odd_texts() + [
        "4845168114407328 fails its check digit",
        "999.1.2.3 and 1.2.3.4.5",
        "30.02.1987 or 1800-01-01",
        "x4845168114407329 48451681144073290000000",
        "version 1.2.3, 50 % of 2020-2021",
    ]
    assert rewritten(spark, texts) == [(t, 0) for t in texts]


def test_no_two_values_meet(spark):
    parts = F.array(pseudonyms._part(F.col("id") % 17, 17), pseudonyms._part(F.floor(F.col("id") / 17), 40))
    new = spark.range(17 * 40).select(pseudonyms.permuted(parts, KEY, F.lit("any")).alias("p"))
    assert new.distinct().count() == 17 * 40
    assert new.where("p[0].v >= 17 or p[1].v >= 40 or p[0].v < 0 or p[1].v < 0").count() == 0


def test_empty_table(spark):
    assert pseudonyms.pseudonymised(documents(spark, ["x"]).limit(0), KEY).count() == 0
