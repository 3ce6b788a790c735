"""Secrets in the syntax of code and configuration, and the fixed patterns against a plain reading. All are made up for the test."""

from __future__ import annotations

import random
import re
import time

import pytest

from tremorlake.llm import secrets


def _literals(text):
    return [text[s["start"] : s["end"]] for s in secrets.find_secrets(text) if s["kind"] == "literal"]


@pytest.mark.parametrize("text", [
    'password = os.getenv("DB_PASSWORD")', "secret_key = settings.SECRET", "token = self.session.token", "passwd = getpass(prompt)",
    "client_secret: ${VAULT_SECRET}", "if password == other: pass", "api_key = config->apiKey",
])
def test_expressions_are_not_literals(text):
    assert _literals(text) == []


@pytest.mark.parametrize("text, want", [
    ('config["password"] = "hunter2!Zq"', ["hunter2!Zq"]),
    ("config['db_pwd'] = 'hunter2!Zq'", ["hunter2!Zq"]),
    (r'password = "hun\"ter2!Zq"', [r"hun\"ter2!Zq"]),
    ('password = """hunter2!Zq\n9#x"""', ["hunter2!Zq\n9#x"]),
    ("const password = `hunter2!Zq`;", ["hunter2!Zq"]),
    ("<password>hunter2!Zq</password>", ["hunter2!Zq"]),
    ('login(password=FIRST)\nFIRST = "hunter2!Zq"', ["hunter2!Zq"]),
    ('FIRST = "hunter2!Zq"\nsecret = FIRST', ["hunter2!Zq"]),
    ('password: str = "hunter2!Zq"', ["hunter2!Zq"]),
    ("db_pwd   =    Zq8!x-77", ["Zq8!x-77"]),
    ('name = "hunter2!Zq"', []),
])
def test_literals_that_reach_a_sensitive_name(text, want):
    assert _literals(text) == want


def _plain(text):
    """The patterns, read one by one from every place on."""
    found = []
    for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
        found += [(m.start(), 0, m.end())] if len(m[2]) >= 12 else []
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found)


def test_pattern_spans_match_a_plain_reading():
    pick = random.Random(3)
    parts = ["password", "TOKEN", "api_key", "apikey", '"', "'", " ", ":", "=", "abcdef0123456789", "AKIA", "ABCDEFGH12345678", "x.y/z+", "\n", "é", "0", "Secret"]
    for _ in range(3000):
        text = "".join(pick.choice(parts) for _ in range(pick.randint(0, 25)))
        base = [(s["start"], secrets.KINDS.index(s["kind"]), s["end"]) for s in secrets.find_secrets(text) if s["kind"] != "literal"]
        assert base == _plain(text)


@pytest.mark.parametrize("part", ['password="', "password='\\", "token:a ", 'x="""', "secret<", "pwd=`", "key=a.", "<password>", "a[b]=", 'password = "a\\'])
def test_time_grows_with_the_length_of_the_text(part):
    text = "password " + part * (200_000 // len(part))
    began = time.perf_counter()
    secrets.find_secrets(text)
    assert time.perf_counter() - began < 5


def test_no_documents_have_no_secrets(spark):
    assert secrets.secret_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
