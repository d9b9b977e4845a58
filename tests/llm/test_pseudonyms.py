"""Pseudonyms keep the format, link equal values and can be taken back.  All personal data here is made up."""

import re
from datetime import date

import pytest
from rows import SCHEMA, documents

from sellerlens.llm.pseudonyms import HIGH, LOW, permute_number, replace_personal_data

TEXTS = {
    1: "Call +1 (017) 555-7713 or write to jo.doe+9@mail7.example.com.",
    2: "4111 1111 1111 1111 4111111111111111, 4111111111111112; 378282246310005",
    3: "On 2024-02-29, 31.12.1999 and 01/02/2003, not 2023-02-30; ip 97.51.17.173!",
    4: "ssn 123-45-6789, order 123456789012345678, version 1.2.3.4.5, 300.1.1.1",
    5: None,
    6: "",
    7: "2024-02-29",
    8: "x" * 50_000 + " a@b.de",
}


def luhn(number):
    digits = [int(d) for d in number if d.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


@pytest.fixture(scope="module")
def replaced(spark):
    return replace_personal_data(documents(spark, TEXTS), "key").checkpoint()


def test_values_are_replaced_in_their_format(replaced):
    new = {r.doc_id: r for r in replaced.collect()}
    assert {i: r.n_replaced for i, r in new.items()} == {1: 2, 2: 3, 3: 4, 4: 1, 5: 0, 6: 0, 7: 1, 8: 1}
    assert re.fullmatch(r"Call \+\d \(\d{3}\) \d{3}-\d{4} or write to [a-z]{2}\.[a-z]{3}\+\d@mail7\.example\.com\.", new[1].text)
    first, second, wrong, third = re.fullmatch(r"([\d ]{19}) (\d{16}), (\d{16}); (\d{15})", new[2].text).groups()
    assert luhn(first) and luhn(second) and luhn(third) and wrong == "4111111111111112"
    assert "2023-02-30" in new[3].text and date.fromisoformat(new[3].text[3:13])
    assert new[3].text[3:13] == new[7].text
    assert "123-45-6789" not in new[4].text and "order 123456789012345678, version 1.2.3.4.5, 300.1.1.1" in new[4].text
    assert new[5].text is None and new[6].text == "" and new[1].word == "clash"


def test_the_key_takes_pseudonyms_back(replaced):
    assert {r.doc_id: r.text for r in replace_personal_data(replaced, "key", back=True).collect()} == TEXTS
    assert {r.doc_id: r.text for r in replace_personal_data(replaced, "other", back=True).collect()} != TEXTS


# Made up for the test, like the texts above.
FORMS = {
    "555 123 4567": r"\d{3} \d{3} \d{4}",
    "1-555-123-4567": r"1-\d{3}-\d{3}-\d{4}",
    "1 (555) 123-4567": r"1 \(\d{3}\) \d{3}-\d{4}",
    "1(555) 123-4567": r"1\(\d{3}\) \d{3}-\d{4}",
    "3782 822463 10005": r"\d{4} \d{6} \d{5}",
    "3782-822463-10005": r"\d{4}-\d{6}-\d{5}",
    "03/25/2021": r"(0\d|1[0-2])/(1[3-9]|2\d|3[01])/\d{4}",
    "12.31.1999": r"(0\d|1[0-2])\.(1[3-9]|2\d|3[01])\.\d{4}",
    "25-03-2021": r"\d\d-(0\d|1[0-2])-\d{4}",
    "_jo@mail.example_": r"_[a-z]{2}@mail\.example_",
    "-jo@mail.example": r"-[a-z]{2}@mail\.example",
    "...jo@mail.example": r"\.\.\.[a-z]{2}@mail\.example",
    "jo@mail.example/2": r"[a-z]{2}@mail\.example/2",
}


def test_other_common_forms(spark):
    texts = dict(enumerate([f"see {form}, or" for form in FORMS]))
    texts |= {20: "02/30/2021 and 3782 822463 10006", 21: "jo@mail.example_jo@mail.example-jo@mail.example", 22: "_" * 50_000 + "a-" * 50_000}
    new = replace_personal_data(documents(spark, texts), "key").checkpoint()
    got = {r.doc_id: r for r in new.collect()}
    for i, (form, pattern) in enumerate(FORMS.items()):
        assert got[i].n_replaced == 1 and form not in got[i].text and re.fullmatch(f"see {pattern}, or", got[i].text), form
    assert luhn(got[4].text) and luhn(got[5].text)
    names = {got[i].text.split("@")[0][-2:] for i in (9, 10, 11, 12)} | set(re.findall(r"([a-z]{2})@", got[21].text))
    assert len(names) == 1 and got[21].n_replaced == 3
    assert got[20].text == texts[20] and got[22].text == texts[22]
    assert {r.doc_id: r.text for r in replace_personal_data(new, "key", back=True).collect()} == texts


def test_month_first_dates_are_permuted(spark):
    days = [f"{m:02}/{d:02}/{y}" for y in range(1990, 2030) for m in range(1, 13) for d in range(13, 29)]
    new = replace_personal_data(documents(spark, dict(enumerate(days))), "key").checkpoint()
    assert len({r.text for r in new.collect()}) == len(days)
    assert {r.doc_id: r.text for r in replace_personal_data(new, "key", back=True).collect()} == dict(enumerate(days))


def test_numbers_are_permuted(spark):
    from pyspark.sql import functions as F

    n = spark.range(HIGH * LOW).select("id", permute_number(F.col("id"), HIGH, LOW, "key", False).alias("new"))
    assert tuple(n.agg(F.min("new"), F.max("new"), F.count_distinct("new")).first()) == (0, HIGH * LOW - 1, HIGH * LOW)


def test_no_python_runs(spark):
    plan = replace_personal_data(documents(spark, TEXTS), "key")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
    assert replace_personal_data(spark.createDataFrame([], SCHEMA), "key").count() == 0


def test_hosts_of_any_length(spark):
    # A made-up address whose host has 100,000 parts.
    text = "see x@" + "a." * 100_000 + "com or y@b.com..."
    rows = spark.createDataFrame([(1, text), (2, text.replace("com", "1"))], "doc_id long, text string")
    got = {r.doc_id: r for r in replace_personal_data(rows, "key").collect()}
    assert got[1].n_replaced == 2 and len(got[1].text) == len(text) and got[2].text == text.replace("com", "1")
