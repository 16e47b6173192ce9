"""Pattern spans against the plain patterns, and labels shared by alike tokens."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from rebuy.llm.private_data import passes_luhn, pattern_spans, private_spans, train

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *m.span()


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet="01245@.+- (é_a", max_size=60))
def test_patterns(text):
    assert pattern_spans(text) == list(plain_spans(text))


def test_alike_numbers_share_a_label():
    # Made-up numbers: the second one is the first without its country code.
    sample = [f"call +1 (3{i}9) 555-51{i}2 or mail a{i}@b.org from 10.0.0.{i} today" for i in range(10, 60)]
    model = train([*sample, *(f"item 12{i}34567890123 sold" for i in range(50))])
    text = "call +1 (319) 555-5132 now, or else 319-555-5132, order 99887766554433221100"
    base, added = private_spans(text, model)
    assert base == [("phone", 5, 22)]
    assert ("phone", text.index("319-"), text.index("319-") + 12) in added
    assert private_spans(None, model) == private_spans("", model) == ([], [])
