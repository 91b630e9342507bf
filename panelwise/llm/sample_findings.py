"""Made-up labelled findings to train the filter of the secret scan on.

None of these strings opens anything: they are drawn at random in the formats
that keys, tokens and passwords have, beside strings that only look like them
(checksums, identifiers, file names, placeholders, numbers).
"""

from __future__ import annotations

import random
import string

_HEX, _ALNUM = "0123456789abcdef", string.ascii_letters + string.digits
_BASE64 = _ALNUM + "+/"
_KEYS = ("token", "api_key", "apikey", "secret", "password", "passwd", "pwd", "access_token", "auth_token", "client_secret", "private_key", "SECRET_KEY", "TOKEN")
_OTHER_KEYS = ("commit", "checksum", "sha1", "md5", "sha256", "digest", "etag", "uuid", "id", "build", "version", "revision", "file", "image", "url",
               "href", "color", "style", "title", "integrity", "session_date", "name")
_PLAIN = ("value", "example", "changeme", "your_token_here", "placeholder", "undefined", "password", "none", "xxxxxxxxxxxx", "string", "required", "default", "test1234")


def sample_address(rng: random.Random) -> tuple[str, int, int, bool]:
    """A finding inside an address, or a whole address, which is no secret itself."""
    draw = lambda letters, size: "".join(rng.choice(letters) for _ in range(size))
    word = lambda: draw(string.ascii_lowercase, rng.choice((4, 6, 8)))
    secret = rng.random() < 0.5
    value = rng.choice((draw(_HEX, 40), draw(_ALNUM, rng.choice((12, 24, 32))), "ghp_" + draw(_ALNUM, 36)) if secret else (word() + word(), rng.choice(_PLAIN), draw(_HEX, 32)))
    if rng.random() < 0.5 and (secret or not set(value) <= set(_HEX)):
        head, tail = f"{word()}://{word()}:", f"@{word()}.com/{word()}"
    else:
        head, tail = f"https://{word()}.com/{word()}?{rng.choice(_KEYS if secret else _OTHER_KEYS)}=", rng.choice(("", "&page=2"))
    text = f"{word()} {head}{value}{tail} {word()}"
    start = text.index(head) + len(head)
    if rng.random() < 0.3:
        return text, text.index("//"), start + len(value + tail), False
    return text, start, start + len(value), secret


def sample_finding(rng: random.Random) -> tuple[str, int, int, bool]:
    """(text, start, end, is a secret)."""
    draw = lambda letters, *sizes: "".join(rng.choice(letters) for _ in range(rng.choice(sizes)))
    word = lambda: draw(string.ascii_lowercase, 3, 5, 8)
    filler = lambda: " ".join(word() for _ in range(rng.randint(0, 6)))
    secret = rng.random() < 0.5
    if secret:
        value = rng.choice((lambda: draw(_HEX, 32, 40, 40, 64), lambda: draw(_HEX.upper(), 40), lambda: draw(_ALNUM, 24, 32, 40), lambda: draw(_BASE64, 40, 44),
                            lambda: "AKIA" + draw(string.ascii_uppercase + string.digits, 16), lambda: "ghp_" + draw(_ALNUM, 36),
                            lambda: "xoxb-" + draw(string.digits, 12) + "-" + draw(_ALNUM, 24), lambda: "sk_live_" + draw(_ALNUM, 24),
                            lambda: draw(_ALNUM + "!#%&*", 10, 12, 16)))()
        key = rng.choice(_KEYS)
        bare = value.startswith(("AKIA", "ghp_", "xoxb", "sk_")) and rng.random() < 0.5
    else:
        value = rng.choice((lambda: draw(_HEX, 32, 40, 40, 64), lambda: "-".join(draw(_HEX, n) for n in (8, 4, 4, 4, 12)), lambda: rng.choice(_PLAIN),
                            lambda: "/".join(word() for _ in range(4)) + rng.choice((".png", ".html", ".py", "")), lambda: draw(string.digits, 10, 16),
                            lambda: word() + word() + word(), lambda: word() + "-" + word() + "-" + draw(string.digits, 2, 4), lambda: rng.choice(_PLAIN)))()
        sure = value in _PLAIN or "/" in value or value.isalpha()
        key = rng.choice(_KEYS if sure and rng.random() < 0.5 else _OTHER_KEYS)
        bare = rng.random() < 0.3
    quote = rng.choice(('"', '"', "'", ""))
    head = filler() + " " if bare else f"{filler()} {key}{rng.choice((' = ', '=', ': '))}{quote}"
    return head + value + ("" if bare else quote) + " " + filler(), len(head), len(head) + len(value), secret
