"""Every key and token here is made up for the test."""

import base64
import hashlib
import json
import re

from rollbook.llm.secret_scan import find_secrets, is_der, scan_secrets, secret_digest


def field(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


KEY = field(0x30, field(0x02, b"\0") + field(0x30, field(0x06, b"\x2a\x86\x48") + field(0x05, b"")) + field(0x04, b"k" * 200))
B64 = base64.b64encode(KEY).decode()


def token(header):
    return ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps(header).encode(), b'{"sub": 1}', b"signature"))


def kinds(text):
    return [k for _, _, k in find_secrets(text)]


def test_base_kinds_follow_their_definitions():
    text = "é PASSWORD = 'abc123' token: token: abcdefg ſecret=abcdefg api_key=12345 AKIA" + "B" * 15 + " AKIA" + "B" * 16 + " " + "ab" * 11 + " " + "ab" * 12
    plain = []
    for name, pattern, keep in (
        ("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
        ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ):
        plain += [(m.start(), m.end(), name) for m in re.finditer(pattern, text) if keep(m)]
    assert find_secrets(text) == sorted(plain) and len(plain) == 3


def test_structure_decides():
    assert is_der(KEY) and not is_der(KEY[:-1]) and not is_der(KEY + b"\0")
    assert kinds(f"x {B64} y") == ["key64"]
    assert kinds(f"x {B64[:-8]} y") == []
    assert kinds(KEY.hex()) == ["hex", "keyhex"]
    assert kinds(f"-----BEGIN PRIVATE KEY-----\n{B64[:60]}\n{B64[60:]}\n-----END PRIVATE KEY-----")[0] == "pem"
    assert kinds(token({"alg": "HS256"})) == ["jwt"] and kinds(token({"typ": "x"})) == []


def test_keys_in_upper_case_hex():
    upper = KEY.hex().upper()
    assert find_secrets(f"x {upper} y") == [(2, 2 + len(upper), "keyhex")]
    assert kinds(upper[:-2]) == [] and kinds(f"a{upper}") == ["keyhex"] and kinds(f"A{KEY.hex()}") == ["hex", "keyhex"]
    assert "keyhex" in kinds(upper[:40] + KEY.hex()[40:])


def test_private_keys_inside_json_strings():
    body = base64.b64encode(field(0x30, field(0x02, b"\0") + field(0x04, b"\xff" * 99))).decode()
    assert "/" in body and body.endswith("=")
    block = "\r\n".join(["-----BEGIN PRIVATE KEY-----", body[:64], body[64:], "-----END PRIVATE KEY-----", ""])
    once = json.dumps({"private_key": block})
    for text in (once, json.dumps(once), once.replace("/", "\\/").replace("=", "\\u003d")):
        assert [text[a:b][:10] + text[a:b][-8:] for a, b, k in find_secrets(text) if k == "pem"] == ["-----BEGINKEY-----"]
        assert "pem" not in kinds(text.replace(body[:8], ""))


def test_public_keys_are_no_secrets():
    method = field(0x30, field(0x06, b"\x2a\x86\x48") + field(0x05, b""))
    numbers = field(0x02, b"n" * 128) + field(0x02, b"\1\0\1")
    for public in (field(0x30, method + field(0x03, b"\0" + field(0x30, numbers))), field(0x30, numbers)):
        assert is_der(public)
        body = base64.b64encode(public).decode()
        assert kinds(f"-----BEGIN PUBLIC KEY-----\n{body}\n-----END PUBLIC KEY-----") == [] and "keyhex" not in kinds(public.hex())
    ssh = b"".join(len(part).to_bytes(4, "big") + part for part in (b"ssh-rsa", b"\1\0\1", b"n" * 128))
    assert kinds("ssh-rsa " + base64.b64encode(ssh).decode() + " me@example.test") == []
    assert kinds(base64.b64encode(field(0x30, method + field(0x04, b"c" * 200))).decode()) == ["key64"]


def test_wrapped_and_encrypted_private_keys():
    block = f"-----BEGIN PRIVATE KEY-----\n{B64}\n-----END PRIVATE KEY-----\n"
    assert kinds("tls.key: " + base64.b64encode(block.encode()).decode()) == ["key64"]
    assert kinds(base64.b64encode(block.replace("PRIVATE", "PUBLIC").encode()).decode()) == []
    assert [s for s in find_secrets(f"keys/of/{B64} x")] == [(8, 8 + len(B64), "key64")]
    cipher = base64.b64encode(bytes(range(64))).decode()
    lines = ["-----BEGIN RSA PRIVATE KEY-----", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0123456789ABCDEF", "", cipher, "-----END RSA PRIVATE KEY-----"]
    assert kinds("\n".join(lines)) == ["pem"] and kinds(json.dumps("\n".join(lines))) == ["pem"]
    assert kinds("\n".join([*lines[:4], cipher[:-8], lines[5]])) == []


def test_odd_rows(spark):
    rows = [(1, "token=abcdef", "x"), (2, None, "y"), (3, "", None), (1, "token=abcdef", "x"), (None, "a " * 50000 + B64, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {(r.doc_id, r.spans): r for r in secret_digest(scan_secrets(docs)).collect()}
    assert set(got) == {(1, "assign:0:12"), (2, ""), (3, ""), (None, f"key64:100000:{100000 + len(B64)}")}
    assert got[1, "assign:0:12"].base_sha256 == hashlib.sha256(b"assign:0:12").hexdigest()
    assert got[2, ""].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert secret_digest(scan_secrets(docs.limit(0))).count() == 0
