import pytest
from pyspark.sql import functions as F

from sparkmart.llm import secret_scan

# All credentials here are made up for the test.
HEX = "0123456789abcdef0123"
KEY = "AKIA" + "ABCDEFGHIJ0123456"
RANDOM = "q7Zr/T1xWb9+LkP0vYc3DfGh8sJm2NaE"


@pytest.fixture(scope="module")
def model(prose):
    words = [w for i in range(300) for w in prose(i, 40).replace("ó", "o").split()]
    return secret_scan.fit_strings(secret_scan.random_strings(2_000), words + ["get_user_name_from_request"] * 20)


@pytest.mark.parametrize("text, spans", [
    ("", []), ("token = \"abcdefghijkl\"", [("assign", 0, 21)]), ("Api_Key:short", []),
    ("token: secret: abcdefghijklmnop", []), (f"é🙂 {KEY}!", [("access", 3, 3 + len(KEY))]),
    (f"x{HEX}", [("hex", 1, 21)]), (f"PASSWD={HEX}", [("assign", 0, 27), ("hex", 7, 27)]),
    ("AKIA0123", []), ("0123456789abcde", []), ("paſſword=abcdefghijklmn", []),
])
def test_pattern_spans(text, spans):
    assert sorted(secret_scan.pattern_spans(text), key=lambda s: s[1:]) == sorted(
        spans, key=lambda s: s[1:])


def test_random_runs_and_identifiers(model):
    assert model.spans(f"see {RANDOM} here") == [("random", 4, 4 + len(RANDOM))]
    assert model.spans("call get_user_name_from_request or anthermarlithoeranli") == []
    assert [k for k, *_ in model.spans(f"secret={RANDOM}")] == ["assign"]


def test_columns_on_odd_rows(documents, model):
    rows = documents([None, "", f"a {HEX} b token={HEX} c", "plain"])
    found = rows.select("text", secret_scan.secret_spans(model).alias("s"))
    texts = [r[0] for r in found.select(secret_scan.redacted("text", "s")).collect()]
    assert texts == [None, "", "a [secret] b [secret] c", "plain"]
    assert secret_scan.fit(documents([None, ""])).ratios.shape == (len(secret_scan.ALPHABET) + 1,) * 2


def test_keys_in_the_corpus_do_not_pass_as_ordinary(documents, prose):
    # Keys and a long encoded blob, made up for the test, beside ordinary prose.
    keys = secret_scan.random_strings(9_000)[6_000:]
    texts = [prose(i, 60) for i in range(300)] + [" ".join(keys), "".join(keys)]
    found = secret_scan.fit(documents(texts))
    assert found.spans(f"see {RANDOM} here") == [("random", 4, 4 + len(RANDOM))]
    assert not any(found.spans(t) for t in texts[:300])


def test_letters_only_and_keys_around_a_pattern(model):
    # Keys made up for the test.
    letters, longer = "qZrTxWbLkPvYcDfGhJsmNaEu", f"q7Zr/T1xWb9+LkP{HEX}YcQ3DfGh8sJm"
    assert model.spans(f"a {letters} b") == [("random", 2, 2 + len(letters))]
    assert model.spans(longer) == [("random", 0, len(longer)), ("hex", 15, 15 + len(HEX))]
    assert [k for k, *_ in model.spans(f"anthermarli_{HEX}")] == ["hex"]
    assert model.spans("ANTHERMARLITHOERANLI") == []
