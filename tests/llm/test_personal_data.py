import re

from corpus_tables import ODD, documents

from fleet_health.llm.personal_data import KINDS, find_personal_data

# Made-up addresses, numbers and keys.
TEXTS = [
    "mail a.b@mail.example.com@x.org%c@d.example or 10.0.0.256, 10.0.0.1.2.3.4.5 é 192.168.1.1",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112, call +1 (555) 010-9999 now or +49 30 12",
    "@ + 1.1.1 a@b 0000000000000000",
]


def by_plain_search(text: str) -> list[tuple[str, int, int]]:
    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m)]


def test_exact_patterns_match_a_plain_search(spark):
    rows = [*ODD, *enumerate(TEXTS, 10), (20, "1" * 30_000), (21, "a." * 20_000), (22, "1.1.1.1 " * 300)]
    found = {r.doc_id: r.base for r in find_personal_data(documents(spark, rows)).collect()}
    for doc_id, text in rows:
        assert [(KINDS[s.kind_no - 1], s.start, s.end) for s in found[doc_id]] == by_plain_search(text or "")


def test_context_finds_further_identifiers(spark):
    known = [(i, f"please note phone: +1 555 010 {1000 + i} thanks") for i in range(20)]
    # The key context is learned from long keys and then marks a short one; prose before numbers stays clean.
    keys = [(100 + i, f'token = "{i:02d}{"ab12" * 9}" end') for i in range(30)]
    rows = [*known, *keys, (200, 'token = "k3y9" end'), (201, "there were 12 apples and 13 pears")]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    assert [(KINDS[s.kind_no - 1], s.value) for s in found[200].spans] == [("key", "k3y9")]
    assert found[200].base == [] and found[201].spans == []


def test_context_marks_whole_grouped_numbers(spark):
    # Made-up numbers; a card number ends in the digit that makes its check sum right.
    def card(i: int) -> str:
        digits = f"4111 1111 1111 {100 + i}"
        doubled = [int(d) * (2 - k % 2) for k, d in enumerate(reversed(digits.replace(" ", "")))]
        return f"{digits}{-sum(d - 9 if d > 9 else d for d in doubled) % 10}"

    phones = [(i, f"phone: +1 (555) 010-{1000 + i} thanks") for i in range(20)]
    cards = [(100 + i, f"paid by card {card(i)} today") for i in range(20)]
    unseen = {200: ("phone", "(555) 010-1234"), 201: ("phone", "555 010 1234"), 202: ("card", "4111 1111 1111 1112")}
    rows = [*phones, *cards, (200, "phone: (555) 010-1234."), (201, "Phone: 555 010 1234 or so"), (202, "card 4111 1111 1111 1112 was refused")]
    found = {r.doc_id: r for r in find_personal_data(documents(spark, rows)).collect()}
    for doc_id, expected in unseen.items():
        assert [(KINDS[s.kind_no - 1], s.value) for s in found[doc_id].spans] == [expected]
        text = dict(rows)[doc_id]
        assert [text[s.start:s.end] for s in found[doc_id].spans] == [expected[1]]


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
