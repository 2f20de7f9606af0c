"""Personal values next to other numbers; all of them are made up for the tests."""

import datetime
import re

import pytest

from stormline.llm import pseudonyms

KEY = b"k" * 32
CARD = "4111 1111 1111 1111"


@pytest.mark.parametrize("text", [f"{CARD} 12/26", f"{CARD} 123", f"7 {CARD}", f"{CARD} 12/26/2027", f"{CARD} {CARD}", f"1 22 {CARD} 333 4444 55555"])
def test_cards_are_found_beside_other_numbers(text):
    alone, _ = pseudonyms.pseudonymise(CARD, KEY)
    fresh, values = pseudonyms.pseudonymise(text, KEY)
    assert CARD not in fresh and ("card", alone) in values


def test_social_security_and_international_phone_numbers():
    fresh, values = pseudonyms.pseudonymise("123-45-6789, +44 20 7946 0958 2024-05-01, +442079460958, +1 (152) 555-0123", KEY)
    assert [k for k, _ in values] == ["social security", "phone", "date", "phone", "phone"]
    assert not any(old in fresh for old in ("123-45-6789", "7946", "2079460958", "555-0123"))
    assert values[1][1].replace(" ", "") == values[3][1] and values[3][1].startswith("+44")
    assert pseudonyms.pseudonymise("000-12-3456 and 666-12-3456", KEY)[1] == []


@pytest.mark.parametrize("text", ["26/12/1984", "12/26/1984", "1984-2-9", "3/4/1984", "03/04/1984", "9.2.1984", "1984-02-09"])
def test_dates_keep_their_notation(text):
    fresh, values = pseudonyms.pseudonymise(f"on {text}.", KEY)
    assert [k for k, _ in values] == ["date"] and text not in fresh
    assert [len(p) for p in re.split(r"\D", values[0][1])] == [len(p) for p in re.split(r"\D", text)]


def test_one_day_has_one_pseudonym_in_every_notation():
    found = [pseudonyms.pseudonymise(t, KEY)[1][0][1] for t in ("2/9/1984", "9.2.1984", "1984-02-09", "1984-2-9")]
    days = {datetime.date(*map(int, (y, m, d))) for y, m, d in ((found[0].split("/")[k] for k in (2, 0, 1)), found[1].split(".")[::-1], found[2].split("-"), found[3].split("-"))}
    assert len(days) == 1
    everyone = {pseudonyms.pseudonymise(f"{m}/{d}/2001", KEY)[0] for m in range(1, 13) for d in range(1, 29)} | {pseudonyms.pseudonymise(f"{d}/{m}/2001", KEY)[0] for m in range(1, 13) for d in range(13, 29)}
    assert len(everyone) == 12 * 28 + 12 * 16


def test_bank_accounts_and_long_addresses():
    text = "GB82 WEST 1234 5698 7654 32, DE89370400440532013000, 2001:db8::ff00:42:8329 and 2001:0db8:0000:0000:0000:ff00:0042:8329"
    fresh, values = pseudonyms.pseudonymise(text, KEY)
    assert [k for k, _ in values] == ["account", "account", "address", "address"]
    assert fresh.startswith("GB") and "WEST" not in fresh and values[2][1] == values[3][1] != "2001:db8::ff00:42:8329"
    assert pseudonyms.pseudonymise(values[0][1], KEY)[1][0][0] == "account"  # the check digits are valid again
    for text in ("GB83 WEST 1234 5698 7654 32", "std::string a::b", "at 12:30:45", "::1"):
        assert pseudonyms.pseudonymise(text, KEY)[0] == text
