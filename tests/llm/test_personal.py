import random
import re

from pyspark.sql import functions as F

from ferry.llm.personal import KINDS, Finder, find_personal_data, fit_finder, luhn, proposals, redact, redact_documents, strict_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in EMAIL.finditer(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def test_strict_spans_match_plain_patterns():
    # Made-up fragments of addresses and numbers, put together at random.
    parts = ["a@b.c", "@", ".", "..", "1.2.3.4", "255", "256.", "+49", "+1 (", "555-", "4111 1111 1111 1111", " ", "-", "x", "_%", "é@a.b", "12", "0", "(", ")", "@a.b@c.d", "\n", "٣"]
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 14)))
        assert [tuple(s[:3]) for s in strict_spans(text)] == plain(text), text


def test_numbers_side_by_side_are_proposed_one_by_one():
    # Made-up card and phone numbers.
    text = "4111 1111 1111 1111 5500-0000-0000-0004 and +1 (826) 555-4081 190.137.223.204."
    found = {(kind, text[start:end]) for kind, start, end in proposals(text)}
    assert {("card", "4111 1111 1111 1111"), ("card", "5500-0000-0000-0004")} <= found
    assert {("phone", "+1 (826) 555-4081"), ("ip", "190.137.223.204")} <= found
    assert [text for _, start, end in proposals("12345678 90ab") if (text := "12345678 90ab"[start:end])] == ["12345678"]
    assert len(proposals("1 2 3 4 5 " * 2_000)) < 200_000


def test_trees_add_loosely_written_data(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    finder = fit_finder(documents)
    # Made-up numbers and addresses; none is in a strict format.
    for text, redacted in [
        ("card 4111.1111.1111.1111 thanks", "card [CARD] thanks"),
        ("pay 4111 1111 1111 1111 5500 0000 0000 0004 now", "pay [CARD] [CARD] now"),
        ("call me at (826) 555-4081 today", "call me at [PHONE] today"),
        ("phone +1 (826) 555-4081 190.137.223.204 is", "phone [PHONE] [IP] is"),
        ("write to jane.doe (at) example.com soon", "write to [EMAIL] soon"),
        ("or jane[at]mail.example [dot] org soon", "or [EMAIL] soon"),
        ("meet (at) noon on 2024-01-05 for order 9807915762804490", "meet (at) noon on 2024-01-05 for order 9807915762804490"),
    ]:
        assert redact(text, finder.spans(text)) == redacted
    assert redact("mail a@b.com!", finder.spans("mail a@b.com!")) == "mail [EMAIL]!"


def test_odd_rows(spark, odd_documents):
    redacted = redact_documents(odd_documents, fit_finder(odd_documents))
    assert redacted.schema == odd_documents.schema and redacted.count() == odd_documents.count()
    texts = [r["text"] for r in redacted.where("doc_id = 7").collect()]
    assert "write to [EMAIL] or [PHONE] now" in texts
    assert find_personal_data(odd_documents, Finder()).where("size(spans) > 0").count() == 1
    assert find_personal_data(odd_documents.limit(0), fit_finder(odd_documents.limit(0))).count() == 0


def test_loosely_written_data_in_the_corpus_is_not_learnt_as_wrong(spark, tables):
    # Made-up: phone numbers without a country code and spelled-out addresses outnumber the strict ones.
    loose = F.format_string(" phone (%03d) 555-%04d or ana%d (at) example.com", F.col("doc_id") % 900 + 100, F.col("doc_id") % 10_000, "doc_id")
    documents = spark.read.parquet(f"{tables}/documents.parquet").withColumn("text", F.concat("text", loose))
    text = "reach us: (826) 555-4081 or jane (at) example.com"
    assert redact(text, fit_finder(documents).spans(text)) == "reach us: [PHONE] or [EMAIL]"


def test_rare_personal_data_is_learnt_from_wherever_it_stands(spark):
    # Made-up card and phone numbers in one of 1,000 documents.
    number = F.format_string("call +1 (%03d) 555-%04d or pay 4111 1111 1111 1111 now", F.expr("id div 1000 + 200"), F.expr("id div 1000"))
    documents = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 1_000 == 0, number).otherwise("nothing to see").alias("text"))
    text = "call (826) 555-4081 or pay 4111.1111.1111.1111 now"
    assert redact(text, fit_finder(documents).spans(text)) == "call [PHONE] or pay [CARD] now"
