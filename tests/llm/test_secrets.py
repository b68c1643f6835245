"""Secrets: structure checks and spans. All keys and tokens here are made up for the tests."""

import base64
import json
import time

from portolan.llm.secrets import der_items, secret_report, secret_spans


def _der(tag, body):
    size = len(body)
    return bytes([tag]) + (bytes([size]) if size < 128 else b"\x82" + size.to_bytes(2, "big")) + body


RSA_KEY = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([7] * 40)) for _ in range(8)))  # made up, no real key


def kinds(text):
    return [kind for _, kind, _ in secret_spans(text)]


def test_patterns_keep_only_long_values():
    assert secret_spans('é PassWord" = "hunter22"') == [(2, 0, 23)]  # made-up password
    assert kinds("token: abc") == []
    assert secret_spans("x AKIA" + "A1" * 8) == [(2, 1, 22)]
    assert kinds("AKIA" + "A" * 15) == []
    assert secret_spans("g" + "0a" * 12 + "g") == [(1, 2, 25)]
    assert kinds("0a" * 11 + "f") == []


def test_keys_count_only_if_their_lengths_add_up():
    text = base64.b64encode(RSA_KEY).decode()
    assert kinds("see " + text) == [4]
    assert kinds("see " + base64.b64encode(RSA_KEY[:-3]).decode()) == []
    assert 4 in kinds(RSA_KEY.hex().upper())
    assert kinds(RSA_KEY.hex()) == [2, 4]
    pem = "-----BEGIN RSA PRIVATE KEY-----\n" + text[:64] + "\n" + text[64:] + "\n-----END RSA PRIVATE KEY-----"
    assert kinds(pem) == [4]
    assert der_items(b"\x02\x05\x00") is None


def test_openssh_key():
    part = lambda x: len(x).to_bytes(4, "big") + x
    key = b"openssh-key-v1\0" + part(b"none") * 2 + part(b"") + (1).to_bytes(4, "big") + part(b"p" * 30) + part(b"s" * 40)
    assert kinds(base64.b64encode(key).decode()) == [4]
    assert kinds(base64.b64encode(key + b"tail").decode()) == []


def test_signed_token_needs_a_header():
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    assert kinds(part({"alg": "HS256"}) + "." + part({"sub": "1"}) + ".c2ln") == [3]
    assert kinds(part({"typ": "x"}) + "." + part({"sub": "1"}) + ".c2ln") == []


def test_report_handles_odd_rows(spark):
    rows = [(1, None, 0), (1, "", 0), (None, "secret=abcdef", 1), (2, "word " * 200_000 + "secret=abcdef", 2)]
    found = secret_report(spark.createDataFrame(rows, "doc_id long, text string, n_hex int")).collect()
    assert sorted((r.doc_id or 0, r.n_assign, r.n_hex, r.spans) for r in found) == [
        (0, 1, 0, "assign:0:13"), (1, 0, 0, ""), (1, 0, 0, ""), (2, 1, 0, "assign:1000000:1000013")]
    assert secret_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_run_of_token_starts_takes_linear_time():
    start = time.process_time()
    assert [kind for _, kind, _ in secret_spans("eyJ" * 350_000)] == []
    assert time.process_time() - start < 5
