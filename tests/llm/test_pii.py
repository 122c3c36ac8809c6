"""Surrogates preserve entity type, format and coreference, and never collide. All PII here is synthetic."""

import re
import unicodedata
from ipaddress import ip_address

import pytest

from donorlens.llm import queries, surrogates
from donorlens.llm.names import GIVEN_NAMES
from donorlens.llm.pii import pseudonymize
from donorlens.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    create_dataframe,
    uses_python_udf,
    load_sample_rows,
)
from tests.support import collect_sorted_rows, sample_dir

PII_TEXTS = {
    1: "Mail jo.doe7@post.example.org, or JO.DOE7@POST.EXAMPLE.ORG!! Not иван@почта.рф",
    2: "+1 (984) 555-0127 is 984-555-0127, unlike +49 30 5550123 and 078-05-1120.",
    3: "4111 1111 1111 1111 = 4111111111111111, not 4111111111111112 from 10.0.200.7.",
    4: "Maria Lopez met John Lopez. Mrs. Lopez left, and Maria said so. Marianne stayed.",
    5: "Анна Иванова и Сергей Петров; Νίκος Παπαδόπουλος",
    6: "😀 jo.doe7@post.example.org",
    7: "DE89 3704 0044 0532 0130 00, DE89370400440532013000, GB82 WEST 1234 5698 7654 32, BE68 5390 0754 7034",
    8: "2001:db8::ff00:42:8329, 2001:0DB8:0000:0000:0000:FF00:0042:8329, 2001:db8:ff00::42:8329, fe80::1c2d",
    9: "用户@例子.中国 مستخدم@مثال.مصر सीता@उदाहरण.भारत さくら@テスト.jp 사용자@예시.한국 jose\u0301@example.org",
}
PII_FREE_TEXTS = [
    None,
    "",
    "Version 1.2.3.4.5 of 2024-01-27, pi 3.141592653589793238, a@b, 999.1.1.1, Maria. Apache License",
]
PII_FREE_TEXTS += [
    "face::add(2024::x) at 2024:01:27 20:15:02, flight DE89 3704 and part XX89370400440532013000"
]


@pytest.fixture(scope="module")
def replaced(spark):
    return {
        row.doc_id: row.text
        for row in pseudonymize(
            create_dataframe(spark, PII_TEXTS.items()), "one"
        ).collect()
    }


def shape(text):
    return re.sub(
        "[а-я]",
        "я",
        re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text))),
    )


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def test_emails_preserve_script_case_and_identity(replaced):
    first, second, third = re.findall(r"[\w.]+@[\w.]+", replaced[1])
    assert shape(replaced[1]) == shape(PII_TEXTS[1]) and not any(
        email in PII_TEXTS[1] for email in (first, second, third)
    )
    assert (second, replaced[6]) == (first.upper(), f"😀 {first}") and first.endswith(
        ".org"
    )


def test_numbers_preserve_format_identity_and_checksum_validity(replaced):
    assert [shape(replaced[n]) for n in (2, 3)] == [shape(PII_TEXTS[n]) for n in (2, 3)]
    assert re.fullmatch(r"\+1 \((\d+)\) ([\d-]+) is \1-\2, unlike \+49 .*", replaced[2])
    assert not re.search(
        "555-?012|078-05-1120|111111|10.0.200.7", replaced[2] + replaced[3]
    )
    spaced_card, valid_card, invalid_card, ipv4 = re.fullmatch(
        r"(.*) = (\d+), not (\d+) from (.*)\.", replaced[3]
    ).groups()
    assert (
        spaced_card.replace(" ", "") == valid_card
        and valid_card[0] == "4"
        and passes_luhn(valid_card)
        and not passes_luhn(invalid_card)
    )
    assert max(map(int, ipv4.split("."))) <= 255


def test_ibans_preserve_country_format_identity_and_checksum_validity(replaced):
    assert shape(replaced[7]) == shape(PII_TEXTS[7])
    before, after = (
        text.replace(" ", "").split(",") for text in (PII_TEXTS[7], replaced[7])
    )
    assert after[0] == after[1] and len({*before, *after}) == 6
    for old, new in zip(before, after, strict=True):
        assert (
            new[:2] == old[:2]
            and int("".join(str(int(char, 36)) for char in new[4:] + new[:4])) % 97 == 1
        )


def test_compressed_and_expanded_ipv6_forms_map_to_same_address(replaced):
    assert (
        re.sub(r"\w", "x", replaced[8]) == re.sub(r"\w", "x", PII_TEXTS[8])
        and replaced[8].split(", ")[1].isupper()
    )
    before, after = (
        [ip_address(address) for address in text.split(", ")]
        for text in (PII_TEXTS[8], replaced[8])
    )
    assert (
        after[0] == after[1] and len({*before, *after}) == 6 and after[3].is_link_local
    )


def test_emails_with_non_latin_or_combining_characters_preserve_script(replaced):
    def get_scripts(text):
        return [unicodedata.name(char).split()[0] for char in text]

    assert get_scripts(replaced[9]) == get_scripts(PII_TEXTS[9])
    assert set(re.findall(r"(\S+)@", replaced[9])).isdisjoint(
        re.findall(r"(\S+)@", PII_TEXTS[9])
    )


def test_names_preserve_gender_script_and_coreference(replaced):
    pattern = (
        r"(\w+) (\w+) met (\w+) \2\. Mrs\. \2 left, and \1 said so\. Marianne stayed\."
    )
    female_name, surname, male_name = re.fullmatch(pattern, replaced[4]).groups()
    assert (
        female_name in GIVEN_NAMES["Latin", "female"].split()
        and male_name in GIVEN_NAMES["Latin", "male"].split()
    )
    assert (
        not {female_name, surname, male_name} & {"Maria", "Lopez", "John"}
        and surname.istitle()
    )
    given_names = re.fullmatch(
        r"(\w+) [А-Я][а-я]+ова и (\w+) [А-Я][а-я]+ов; (\w+) [Α-Ω][α-ω]+ος", replaced[5]
    ).groups()
    pools = [("Cyrillic", "female"), ("Cyrillic", "male"), ("Greek", "male")]
    assert all(
        name in GIVEN_NAMES[pool].split()
        for name, pool in zip(given_names, pools, strict=True)
    )
    assert set(re.findall(r"\w\w+", replaced[5])).isdisjoint(
        re.findall(r"\w\w+", PII_TEXTS[5])
    )


def test_very_long_email_is_fully_replaced(spark):
    email = "Ab1" * 100_000 + "@example.org"
    result = pseudonymize(create_dataframe(spark, [(1, email)]), "one").first().text
    assert shape(result) == shape(email) and "Ab1Ab1Ab1" not in result


def test_surrogate_depends_on_secret_but_not_on_other_rows(spark, replaced):
    single_doc = create_dataframe(spark, [(6, PII_TEXTS[6])])
    assert (
        pseudonymize(single_doc, "one").first().text
        == replaced[6]
        != pseudonymize(single_doc, "two").first().text
    )


@pytest.mark.parametrize(
    "numbers", [range(200, 320), range(10)], ids=["crowded_format", "full_format"]
)
def test_colliding_surrogates_are_regenerated_until_unique(spark, monkeypatch, numbers):
    monkeypatch.setattr(surrogates, "ATTEMPTS_WITHIN_FORMAT", 2)
    values = set(map(str, numbers))
    entities = spark.createDataFrame(
        [("phone", value) for value in values], "kind string, value string"
    )
    surrogate_by_value = dict(
        surrogates.assign_surrogates(entities, "one", materialize)
        .select("value", "surrogate")
        .collect()
    )
    assert surrogate_by_value.keys() == values and len(
        set(surrogate_by_value.values()) - values
    ) == len(values)


def test_preserves_edge_case_rows_and_extra_columns(spark, replaced):
    pii_free_rows = [*enumerate(PII_FREE_TEXTS), (None, "a" * 500_000)]
    docs = create_dataframe(
        spark,
        [
            *pii_free_rows,
            (None, PII_TEXTS[6]),
            (9, PII_TEXTS[6]),
            (9, PII_TEXTS[6]),
            (9, f"{PII_TEXTS[6]} " * 5000),
        ],
    )
    result = pseudonymize(docs.selectExpr("*", "1 AS replaced"), "one")
    expected = [(*row, *CONFLICTING_COLUMN_NAMES, []) for row in pii_free_rows]
    expected += [
        (doc_id, replaced[6], *CONFLICTING_COLUMN_NAMES, ["email"])
        for doc_id in (None, 9, 9)
    ]
    expected += [
        (9, f"{replaced[6]} " * 5000, *CONFLICTING_COLUMN_NAMES, ["email"] * 5000)
    ]
    assert sorted(map(repr, collect_sorted_rows(result))) == sorted(
        map(repr, expected)
    ) and not uses_python_udf(result)
    assert pseudonymize(create_dataframe(spark, []), "one").collect() == []


def test_replaces_exactly_the_pii_spans_in_sample_data(spark):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    result = {
        row.doc_id: row.text
        for row in queries.pseudonymized_documents(
            spark, sample_dir("sf0.01")
        ).collect()
    }
    pairs = set()
    for row in load_sample_rows("documents"):
        before, after = row["text"], result[row["doc_id"]]
        assert pii_pattern.split(after) == pii_pattern.split(before)
        pairs |= set(
            zip(pii_pattern.findall(before), pii_pattern.findall(after), strict=True)
        )
    assert len(pairs) > 30 and len(
        {value for pair in pairs for value in pair}
    ) == 2 * len(pairs)
