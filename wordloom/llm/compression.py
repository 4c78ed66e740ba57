"""Per-row text compression for shuffles that move the entire corpus.

Spark's shuffle codec only compresses repeated strings. Zstandard also applies entropy coding, which
reduces the size of such a shuffle by a quarter to a third.
"""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F


def compress_text(text: Column | str) -> Column:
    """Compress each text's UTF-8 bytes into one Zstandard frame, treating null as empty."""

    def compress(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        frames = [compressor.compress(text or b"") for text in texts.to_pylist()]
        return pa.array(frames, pa.binary())

    return F.arrow_udf(compress, "binary")(F.encode(text, "UTF-8"))


def decompress(frames: pa.Array) -> list[bytes]:
    """Decompress frames from ``compress_text`` to UTF-8 bytes. For use inside a task."""
    return list(map(zstandard.ZstdDecompressor().decompress, frames.to_pylist()))
