"""Personal data in more scripts and kinds. All names, addresses and numbers are made up here."""

from __future__ import annotations

import ipaddress
import re
import time

import pytest

from latentspark.llm import surrogates

KEY = b"k" * 32


def new(text: str) -> str:
    return surrogates.replace_personal_data(text, KEY)


@pytest.mark.parametrize("address", ["иван.петров@почта.рф", "李雷@例子.公司", "müller@straße.de", "Ünal.Öz@web.org"])
def test_addresses_in_any_script(address):
    found = new(f"write to {address}!").removeprefix("write to ").removesuffix("!")
    assert len(found) == len(address) and found.rpartition(".")[2] == address.rpartition(".")[2]
    changed = [a != b for a, b in zip(found, address.lower()) if b.isalpha()]
    assert sum(changed) > len(changed) / 3
    assert [c.isalpha() for c in found] == [c.isalpha() for c in address]
    assert ["CYRILLIC" if "Ѐ" <= c <= "ӿ" else "" for c in found] == [
        "CYRILLIC" if "Ѐ" <= c <= "ӿ" else "" for c in address]


def test_accounts_social_numbers_and_long_addresses():
    account, other, social, network = new(
        "DE89 3704 0044 0532 0130 00|GB82WEST12345698765432|078-05-1120|2001:db8::8a2e:370:7334").split("|")
    for value, shape in ((account, r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d"), (other, r"GB\d\d[A-Z]{4}\d{14}")):
        assert re.fullmatch(shape, value) and surrogates._remainder(value.replace(" ", "")) == 1
    assert "3704" not in account and "WEST" not in other
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", social) and social != "078-05-1120"
    assert ipaddress.IPv6Address(network) != ipaddress.IPv6Address("2001:db8::8a2e:370:7334")
    plain = "at 12:30:45 std::vector a::b DE00 1234 5678, 2024-01-02"
    assert new(plain) == plain


def test_more_forms_of_address():
    text = new("Dr. Anna Kern and Señorita Ana Ruiz came. Kern left")
    assert not re.search("Anna|Kern|Ana|Ruiz", text) and text.startswith("Dr. ")


def test_everyday_words_stay():
    text = "Mr President said the President of France waits"
    assert new(text) == text
    text = new("Ms. Will Smith asked. Will it rain? Will Smith knew")
    assert "Will it rain?" in text and "Smith" not in text and text.count("Will") == 1


def test_long_runs_take_linear_time():
    begin = time.perf_counter()
    new("a" * 1_000_000 + " @ " + "b." * 100_000)
    assert time.perf_counter() - begin < 2


def test_without_a_key_each_column_has_its_own(spark):
    row = spark.createDataFrame([("anna@web.org",)], "text string").select(
        surrogates.surrogate_column("text"), surrogates.surrogate_column("text")).first()
    assert len({*row, "anna@web.org"}) == 3
