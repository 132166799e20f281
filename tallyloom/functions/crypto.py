"""Column encryption with AES through Spark's built-in ``aes_encrypt`` / ``aes_decrypt``.

ECB mode is deterministic: equal values give equal ciphertexts, so encrypted columns can
still be joined and grouped, but it also reveals which values (and 16-byte blocks) are
equal.  GCM mode is randomised and authenticated, for columns that need no joining.
The key is a literal in the query plan, so plans of these jobs must be treated as secret.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The deterministic export format is AES-128; the other modes take any AES key.
KEY_LENGTHS = {"ECB": (16,), "GCM": (16, 24, 32), "CBC": (16, 24, 32)}
PADDING = {"ECB": "PKCS", "GCM": "DEFAULT", "CBC": "PKCS"}


def key_bytes(key: bytes | str, mode: str) -> bytes:
    """Validate an AES key for ``mode``; text keys are taken as their UTF-8 bytes."""
    raw = key.encode("utf-8") if isinstance(key, str) else bytes(key)
    if len(raw) not in KEY_LENGTHS[mode]:
        raise ValueError(f"an AES key for {mode} has {' or '.join(map(str, KEY_LENGTHS[mode]))} bytes, got {len(raw)}")
    return raw


def _mode(mode: str) -> str:
    mode = mode.upper()
    if mode not in PADDING:
        raise ValueError(f"unsupported AES mode {mode!r}")
    return mode


def encrypt_text(value: Column, key: bytes | str, mode: str = "ECB") -> Column:
    """Base64 text, on one line, of the AES ciphertext of the UTF-8 bytes of ``value``."""
    mode = _mode(mode)
    cipher = F.aes_encrypt(value, F.lit(key_bytes(key, mode)), F.lit(mode), F.lit(PADDING[mode]))
    # Spark's base64 breaks lines after 76 characters; the export format wants one line.
    return F.regexp_replace(F.base64(cipher), "[\r\n]", "")


def decrypt_text(value: Column, key: bytes | str, mode: str = "ECB") -> Column:
    """Clear text of a value written by :func:`encrypt_text`; a bad value raises."""
    mode = _mode(mode)
    plain = F.aes_decrypt(F.unbase64(value), F.lit(key_bytes(key, mode)), F.lit(mode), F.lit(PADDING[mode]))
    return plain.cast("string")
