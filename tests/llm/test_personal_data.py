import re
import string

from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm.personal_data import find_personal_data, personal_spans

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def found(text):
    return [(s["kind"], s["start"], s["end"]) for s in personal_spans(text)]


# All personal data below is made up for the tests.
@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="@@..--++ ()_%a1290é\n", max_size=60))
def test_first_kinds_match_the_plain_patterns(text):
    assert [s for s in found(text) if s[0] in ("email", "ip", "card", "phone")] == plain_spans(text)


def test_checksums_and_context():
    assert found("x 4111 1111 1111 1111 y 4111 1111 1111 1112") == [("card", 2, 21)]
    assert found("GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32") == [("iban", 0, 27)]
    assert found("part 123-45-6789") == [] and found("ssn 123-45-6789") == [("national_id", 4, 15)]
    low, high = personal_spans("see 10.0.0.1")[0], personal_spans("server 10.0.0.1")[0]
    assert low["score"] < high["score"]


def test_ibans_end_where_their_country_says():
    for iban in ("BE68 5390 0754 7034", "AT61 1904 3002 3457 3201", "ES91 2100 0418 4502 0005 1332",
                 "PL61 1090 1014 0000 0712 1981 2874", "NO93 8601 1117 947"):
        for code in (iban, iban.replace(" ", "")):
            for after in ("", " BIC", " SWIFT CODE", " 1234 5678", ", BIC"):
                assert ("iban", 0, len(code)) in found(code + after)
    assert found("SE12 ABCD EFGH ES91 2100 0418 4502 0005 1332 BIC") == [("iban", 15, 44)]


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" * 150_000,
                 string.ascii_letters * 5_000):
        personal_spans(text)


def test_every_row_has_a_result(odd_docs, no_docs):
    assert find_personal_data(odd_docs).count() == odd_docs.count()
    assert find_personal_data(no_docs).count() == 0
