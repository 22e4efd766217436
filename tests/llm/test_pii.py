"""Tests for PII detection and surrogates that preserve type, format, uniqueness and coreference.

All names, addresses, numbers and credentials here are synthetic.
"""

import re

import pyarrow as pa
import pytest

from gatecast.llm import queries, surrogates
from gatecast.llm.entities import GIVEN_NAMES, find_mentions
from gatecast.llm.pii import pseudonymize, build_surrogate_table
from tests.llm.texts import index_by_doc_id, documents

KEY = b"a key for the tests"

# Each text contains one entity, delimited by "|".
CASES = [
    ("email", "Write to |Kim.Lo+news@Mail7.example.com|."),
    ("email", "пишите |иван@пример.рф|, спасибо"),
    ("secret", "id AKIA|ABCDEFGH23456789| here"),
    ("secret", 'token = "|04dbebab91ab85687d33eeaaf9ac699e|"'),
    ("secret", "PASSWORD=|hunter2-Again|. Next"),
    ("iban", "pay |DE89 3704 0044 0532 0130 00| today"),
    ("ipv4", "from |203.0.113.77|."),
    ("ipv6", "from |2001:1db8::18a2:e370:7334| too"),
    ("card", "|4111 1111 1111 1111|!!"),
    ("card", "amex |378282246310005|"),
    ("account", "no. |4111111111111112|"),
    ("ssn", "ssn |078-05-1120|"),
    ("phone", "call +1 |(017) 555-0113| 97 times"),
    ("phone", "or +44 |20 7946 0958|."),
]


def extract_mentions(text: str) -> list[tuple[str, str]]:
    return [(m.kind, text[m.start : m.end]) for m in find_mentions(pa.array([text]))[0]]


def shape(text: str) -> str:
    for pattern, placeholder in {
        "[0-9]": "0",
        "[a-z]": "a",
        "[A-Z]": "A",
        "[а-ѿ]": "я",
    }.items():
        text = re.sub(pattern, placeholder, text)
    return text


@pytest.mark.parametrize("kind, marked", CASES)
def test_surrogate_preserves_format_and_detected_entity_type(kind, marked):
    prefix, original, suffix = marked.split("|")
    [mention] = find_mentions(pa.array([prefix + original + suffix]))[0]
    assert mention[:3] == (len(prefix), len(prefix + original), kind)
    for attempt in range(8):
        surrogate = surrogates.generate_candidate(KEY, kind, mention.value, attempt)
        rendered = surrogates.render(kind, original, surrogate)
        assert rendered != original and extract_mentions(
            prefix + rendered + suffix
        ) == [(kind, rendered)]
        assert shape(rendered) == shape(original) or kind == "ipv6"


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0. See v1.2.3.4 or 1.2.3.4.5 or 999.1.1.1",
        "On 2024-03-18 at 12:30:45 it rose by +3.5 to 1,234,567.89; pi is 3.1415926535897932",
        "The secret: nobody knows. Meet @noon. General Public License. Mary had a little lamb.",
    ],
)
def test_ordinary_text_has_no_mentions(text):
    assert extract_mentions(text) == []


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met Mr. Quill and John Oakes. Later Mary thanked OAKES.",
        "Dr. Oakes replied.",
        "Анна Петрова и Иван Петров",
    ]
    actual = index_by_doc_id(pseudonymize(documents(spark, texts), KEY), "text")
    pattern = r"(\w+) (\w+) met Mr\. \2 and (\w+) (\w+)\. Later \1 thanked (\w+)\."
    female_name, surname, male_name, other_surname, upper_surname = re.fullmatch(
        pattern, actual[0][0]
    ).groups()
    assert (
        female_name in GIVEN_NAMES["female_name"]
        and male_name in GIVEN_NAMES["male_name"]
    )
    assert (
        len(
            {
                female_name,
                surname,
                male_name,
                other_surname,
                "Mary",
                "Quill",
                "John",
                "Oakes",
            }
        )
        == 8
    )
    assert actual[0][0].isascii() and upper_surname == other_surname.upper()
    assert actual[1] == (f"Dr. {other_surname} replied.",)
    female_name, female_surname, _, male_name, male_surname = actual[2][0].split()
    assert (
        female_name in GIVEN_NAMES["female_name"]
        and male_name in GIVEN_NAMES["male_name"]
    )
    assert (
        re.fullmatch("[А-я ]+", actual[2][0])
        and female_surname[-1] == "а" != male_surname[-1]
    )


def test_entity_variants_share_a_key_dependent_surrogate(spark):
    docs = documents(
        spark, ["é lo@example.org (212) 555-0100", "É LO@EXAMPLE.ORG 212.555.0100"]
    )
    actual = index_by_doc_id(pseudonymize(docs, KEY), "text", "replaced")
    assert len({re.sub(r"\W", "", text.lower()) for text, _ in actual.values()}) == 1
    assert actual[0][1] == [(2, 16, "email"), (17, 31, "phone")]
    assert (
        index_by_doc_id(pseudonymize(docs.repartition(2), KEY), "text", "replaced")
        == actual
    )
    assert index_by_doc_id(pseudonymize(docs, b"another"), "text", "replaced") != actual


def test_surrogates_avoid_collisions_when_value_space_is_saturated(spark):
    addresses = [f"1.{n // 100}.{n // 10 % 10}.{n % 10}" for n in range(1000)]
    names = [("male_name", name.lower()) for name in GIVEN_NAMES["male_name"]]
    entities = [
        *(("ipv4", ip) for ip in addresses),
        *(("secret", d) for d in "0123456789"),
        *names,
    ]
    table = build_surrogate_table(
        spark.createDataFrame(entities * 2, "kind string, value string"), KEY
    )
    rows = table.collect()
    generated = {row.surrogate for row in rows}
    assert len(rows) == len(generated) == len(entities) and not generated & {
        row.value for row in rows
    }


def test_query_replaces_only_pii(spark, corpus, corpus_folder):
    actual = index_by_doc_id(
        queries.pii_surrogates(spark, corpus_folder), "text", "n_replaced"
    )
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+|\d{16}|\d+(?:\.\d+){3}|\(\d+\) \d+-\d+|[0-9a-f]{18,}|AKIA\w+"
    )
    assert actual.keys() == corpus.keys() and any(count for _, count in actual.values())
    for doc_id, text in corpus.items():
        pii_values = pii_pattern.findall(text or "") if len(text or "") < 20_000 else []
        assert not any(value in actual[doc_id][0] for value in pii_values)
        assert pii_values or actual[doc_id] == (text, 0)
