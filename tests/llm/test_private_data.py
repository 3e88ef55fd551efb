"""Which forms of private values are found, and which look-alikes are left."""

import re

from studgrid.llm.private_data import replace_private_data


def replaced(spark, texts):
    rows = replace_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "secret").collect()
    return {texts[r.doc_id]: (r.text, r.n_replaced) for r in rows}


def test_national_phone_numbers_are_replaced_and_look_alikes_stay(spark):
    # Numbers made up for this test.
    numbers = ["415-555-0100", "415.555.0100", "415 555 0100", "1-800-555-0100", "030 1234567", "030/1234567", "0171-1234567",
               "020 7946 0958", "06 12 34 56 78", "06.12.34.56.78"]
    others = ["2024-01-10", "10.12.2024", "01.10.2024 12:30", "01/10/2024 12:30", "01-10-2024 12:30:15", "version 3.12.1045",
              "2024-01-10 09:30:00", "pages 100-2000", "0.123456789", "1,415.555", "978-3-16-148410-0", "12 345 678"]
    found = replaced(spark, [f"Tel.: {n}, or so" for n in numbers] + others)
    for n in numbers:
        text, count = found[f"Tel.: {n}, or so"]
        assert count == 1 and n not in text, n
        assert [c for c in text if not c.isdigit()] == [c for c in f"Tel.: {n}, or so" if not c.isdigit()]
    assert {t: found[t] for t in others} == {t: (t, 0) for t in others}


def test_keys_without_digits_are_replaced(spark):
    # Keys made up for this test.
    keys = ["AKIA" + "QWERTZUIOPASDFGH", "ASIA" + "QWERTZUIOPASDFGH", "abcdef" * 6,
            *(p + "qwertzuiopasdfgh" for p in ("sk_", "pk-", "ghp_", "gho_", "xoxb-", "xoxp-"))]
    found = replaced(spark, [f"the key {k} opens it" for k in keys])
    assert all(n == 1 and k not in text for k, (text, n) in zip(keys, (found[f"the key {k} opens it"] for k in keys), strict=True))


def test_later_mentions_and_scripts_of_names(spark):
    # Names made up for this test.
    texts = ["Mr. John Smith called. Later John Smith wrote, and Smith left; Smith's hat stayed with SMITH and Smithson.",
             "Dr. John Smith", "Frau Anna O'Brien-Lee, dann Anna", "Mr. Γιώργος Παπάς", "Господин Иван Петров", "John and Smith are free here"]
    found = replaced(spark, texts)
    text, count = found[texts[0]]
    match = re.fullmatch(r"Mr\. (\w+no) (\w+) called\. Later (\w+) (\w+) wrote, and (\w+) left; (\w+)'s hat stayed with (\w+) and Smithson\.", text)
    given, name = match[1], match[2]
    assert match.groups() == (given, name, given, name, name, name, name.upper()) and count == 5
    assert found[texts[1]] == (f"Dr. {given} {name}", 1)
    match = re.fullmatch(r"Frau (\w+na) (\w+), dann (\w+)", found[texts[2]][0])
    assert match[1] == match[3]
    assert re.fullmatch(r"Mr\. [Α-ω]+νο [Α-ω]+ν", found[texts[3]][0]) and re.fullmatch(r"Господин [А-я]+но [А-я]+н", found[texts[4]][0])
    assert found[texts[5]] == (texts[5], 0)


def test_keys_of_any_length_are_replaced_and_columns_kept(spark):
    # Keys made up for this test.
    keys = ["0123456789abcdef" * 10, "sk_" + "a1B2" * 100, "x" * 90 + "@mail.example"]
    found = replaced(spark, [f"<{k}>" for k in keys])
    assert all(n == 1 and k[4:40] not in text for k, (text, n) in zip(keys, (found[f"<{k}>"] for k in keys), strict=True))
    odd = spark.createDataFrame([("a@b.example", 1, 2, 3), (None, 4, 5, 6)], "text string, _found int, digest int, special int")
    rows = replace_private_data(odd, "k").collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(1, 2, 3, 1), (4, 5, 6, 0)]
