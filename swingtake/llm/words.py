"""Words of letters and digits, as UTF-8 bytes."""

from __future__ import annotations

import pyarrow as pa

# A-Z in lower case; all but 0-9, a-z and the bytes of non-ASCII characters become blanks.
_KEPT = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """The words of a text in order, only A-Z lower-cased; a null text has none."""
    return text.translate(_KEPT).split() if text else []


def texts(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()
